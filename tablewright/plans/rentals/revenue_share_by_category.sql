SELECT fc.name, CAST(sum(p.amount) AS DECIMAL(25,2)) AS revenue,
       CAST(sum(p.amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM payment) AS DOUBLE) AS share
FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film_category fc ON i.film_id = fc.film_id
GROUP BY fc.name
