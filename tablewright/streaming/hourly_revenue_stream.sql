SELECT date_trunc('hour', payment_date) AS window_start,
       date_trunc('hour', payment_date) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM payment) p
WHERE rn = 1
GROUP BY 1, 2
