WITH paid AS (
  SELECT p.payment_date, p.amount, i.store_id
  FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM payment) p
  LEFT JOIN rental r ON p.rental_id = r.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE p.rn = 1)
SELECT store_id, date_trunc('day', payment_date) - to_days(k) AS window_start,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_sales
FROM paid, range(0, 7) t(k)
GROUP BY 1, 2
