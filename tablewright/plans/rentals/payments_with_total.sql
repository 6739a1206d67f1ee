WITH paths AS (
  SELECT p.payment_id, p.amount, fc.name, fc.film_id
  FROM payment p
  LEFT JOIN rental r ON p.rental_id = r.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film_category fc ON i.film_id = fc.film_id),
mult AS (SELECT film_id, name, count(*) AS m FROM film_category GROUP BY 1, 2)
SELECT x.amount, x.payment_id, x.name,
       CAST(CASE WHEN x.name IS NULL THEN NULL
                 ELSE (SELECT sum(amount) FROM payment) * m.m END AS DECIMAL(25,2)) AS total_amount
FROM paths x LEFT JOIN mult m ON x.film_id = m.film_id AND x.name = m.name
ORDER BY x.name ASC NULLS LAST, x.payment_id
