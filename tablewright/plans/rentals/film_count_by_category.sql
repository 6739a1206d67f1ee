SELECT fc.name, CAST(count(f.title) AS BIGINT) AS total_count
FROM film f JOIN film_category fc ON f.film_id = fc.film_id
GROUP BY fc.name
ORDER BY total_count DESC
