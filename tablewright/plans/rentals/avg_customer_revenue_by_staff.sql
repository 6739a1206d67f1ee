-- Exact mean rounded half away from zero, in integer cents: sign(c) * ((2|c| + n) // 2n).
SELECT staff_id,
       CAST(CASE WHEN n = 0 THEN NULL
                 ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS DECIMAL(18,2))
         AS avg_revenue_per_customer
FROM (
  SELECT staff_id, CAST(sum(total) * 100 AS HUGEINT) AS c, count(total) AS n
  FROM (SELECT staff_id, customer_id, sum(amount) AS total FROM payment GROUP BY 1, 2) t
  GROUP BY staff_id) s
