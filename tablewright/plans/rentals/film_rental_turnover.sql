-- Copies in stock per film, the rentals of those copies, and rentals per copy.
WITH per_copy AS (SELECT inventory_id, count(*) AS r FROM rental GROUP BY inventory_id),
per_film AS (
    SELECT i.film_id, CAST(count(*) AS BIGINT) AS copies, CAST(coalesce(sum(pc.r), 0) AS BIGINT) AS rentals
    FROM inventory i LEFT JOIN per_copy pc ON i.inventory_id = pc.inventory_id
    GROUP BY i.film_id)
SELECT pf.film_id, f.title, pf.copies, pf.rentals, pf.rentals / pf.copies AS rentals_per_copy
FROM per_film pf LEFT JOIN film f ON pf.film_id = f.film_id
