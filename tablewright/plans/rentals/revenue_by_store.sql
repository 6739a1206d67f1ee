WITH agg AS (
  SELECT i.store_id, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(25,2)) AS total_sales,
         CAST(count(*) AS BIGINT) AS payments
  FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  GROUP BY i.store_id)
SELECT store_id, total_sales, payments,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM agg
