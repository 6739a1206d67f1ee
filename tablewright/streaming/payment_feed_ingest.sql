SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM payment) p
WHERE rn = 1 AND amount IS NOT NULL
