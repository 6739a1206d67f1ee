SELECT CAST(date_trunc('month', payment_date) AS DATE) AS period_start,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_sales
FROM payment
GROUP BY 1
