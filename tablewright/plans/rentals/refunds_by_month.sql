-- Refund payments (negative amounts) per month and staff member, each payment once.
WITH refunds AS (SELECT DISTINCT payment_id, staff_id, payment_date, amount FROM payment WHERE amount < 0)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, staff_id,
       CAST(count(*) AS BIGINT) AS refunds,
       CAST(-sum(amount) AS DECIMAL(18,2)) AS refunded
FROM refunds
GROUP BY 1, 2
