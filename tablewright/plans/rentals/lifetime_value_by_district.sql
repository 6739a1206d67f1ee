SELECT CAST(CASE WHEN n = 0 THEN NULL
                 ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS DECIMAL(18,2))
         AS avg_lifetime_value,
       district
FROM (
  SELECT district, CAST(sum(total) * 100 AS HUGEINT) AS c, count(total) AS n
  FROM (
    SELECT c.customer_id, a.district, sum(p.amount) AS total
    FROM payment p
    JOIN store_customer c ON p.customer_id = c.customer_id
    JOIN address a ON c.address_id = a.address_id
    GROUP BY 1, 2) t
  GROUP BY district) s
ORDER BY avg_lifetime_value DESC NULLS FIRST
