SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, country ASC) AS INTEGER) AS position,
       country, total_sales
FROM (SELECT a.country, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(25,2)) AS total_sales
      FROM payment p JOIN store_customer c ON p.customer_id = c.customer_id
      JOIN address a ON c.address_id = a.address_id
      WHERE a.country IS NOT NULL
      GROUP BY a.country) t
ORDER BY total_sales DESC, country ASC
LIMIT 10
