SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(coalesce(sum(p.amount) FILTER (WHERE f.rating = 'G'), 0) AS DECIMAL(25,2)) AS g,
       CAST(coalesce(sum(p.amount) FILTER (WHERE f.rating = 'PG'), 0) AS DECIMAL(25,2)) AS pg,
       CAST(coalesce(sum(p.amount) FILTER (WHERE f.rating = 'PG-13'), 0) AS DECIMAL(25,2)) AS pg_13,
       CAST(coalesce(sum(p.amount) FILTER (WHERE f.rating = 'R'), 0) AS DECIMAL(25,2)) AS r,
       CAST(coalesce(sum(p.amount) FILTER (WHERE f.rating = 'NC-17'), 0) AS DECIMAL(25,2)) AS nc_17,
       CAST(coalesce(sum(p.amount) FILTER (WHERE f.rating IS NULL
            OR f.rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')), 0) AS DECIMAL(25,2)) AS unrated
FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
GROUP BY 1
