SELECT CAST(grouping(i.store_id) + grouping(f.rating) AS INTEGER) AS level, i.store_id, f.rating,
       CAST(count(*) AS BIGINT) AS copies
FROM inventory i LEFT JOIN film f ON i.film_id = f.film_id
GROUP BY ROLLUP (i.store_id, f.rating)
