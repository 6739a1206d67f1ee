SELECT customer_id, CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_amount,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM payment) p
WHERE rn = 1
GROUP BY customer_id
