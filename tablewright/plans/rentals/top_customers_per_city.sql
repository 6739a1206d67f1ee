SELECT city_id, city, customer_id, total_amount, city_rank FROM (
  SELECT a.city_id, a.city, p.customer_id,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(25,2)) AS total_amount,
         CAST(rank() OVER (PARTITION BY a.city_id ORDER BY coalesce(sum(p.amount), 0) DESC) AS INTEGER) AS city_rank
  FROM payment p JOIN store_customer c ON p.customer_id = c.customer_id
  JOIN address a ON c.address_id = a.address_id
  WHERE a.city_id IS NOT NULL
  GROUP BY a.city_id, a.city, p.customer_id) t
WHERE city_rank <= 3
