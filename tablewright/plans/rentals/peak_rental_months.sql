SELECT month, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS month_rank
FROM (SELECT CAST(month(payment_date) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(25,2)) AS total_sales
      FROM payment GROUP BY 1) m
