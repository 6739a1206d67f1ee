-- The job recounts its sketch candidates exactly, so its list is the exact heavy-hitter set.
SELECT customer_id, CAST(count(*) AS BIGINT) AS rentals
FROM rental
GROUP BY customer_id
HAVING count(*) > 0.005 * (SELECT count(*) FROM rental)
