-- Days each rented copy stayed out, per genre of its film; repeated genre rows count once.
WITH genres AS (SELECT DISTINCT film_id, name AS category FROM film_category),
rows AS (
    SELECT datediff('second', r.rental_date, r.return_date) AS secs, g.category
    FROM rental r
    LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
    LEFT JOIN genres g ON i.film_id = g.film_id)
SELECT category,
       CAST(count(secs) AS BIGINT) AS returned_rentals,
       sum(secs) / count(secs) / 86400.0 AS mean_days,
       quantile_cont(secs, 0.5) / 86400.0 AS median_days,
       CAST(count(*) FILTER (WHERE secs IS NULL) AS BIGINT) AS still_out
FROM rows
GROUP BY category
