SELECT CAST(avg(total) AS DOUBLE) AS avg_revenue
FROM (
  SELECT CAST(payment_date AS DATE) AS d, sum(amount) AS total
  FROM payment
  WHERE dayofweek(payment_date) = 0
  GROUP BY 1) daily
