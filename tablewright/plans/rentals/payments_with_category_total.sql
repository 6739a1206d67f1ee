WITH paths AS (
  SELECT p.payment_id, p.amount, fc.name
  FROM payment p
  LEFT JOIN rental r ON p.rental_id = r.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film_category fc ON i.film_id = fc.film_id)
SELECT amount, payment_id, name,
       CAST(CASE WHEN name IS NULL THEN NULL ELSE sum(amount) OVER (PARTITION BY name) END
            AS DECIMAL(25,2)) AS total_amount
FROM paths
ORDER BY name ASC NULLS LAST, payment_id
