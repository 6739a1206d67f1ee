SELECT month, staff_id, total_sales,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_sales DESC) AS INTEGER) AS staff_rank
FROM (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, staff_id,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_sales
      FROM payment GROUP BY 1, 2) m
