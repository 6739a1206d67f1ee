-- Customers of each first-rental-month cohort who rent again n calendar months later.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       count(*) / s.cohort_size AS retention
FROM active a
JOIN first f ON a.customer_id = f.customer_id
JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
