SELECT payments, total_sales, CAST(CAST(CASE WHEN n = 0 THEN NULL ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_sales
FROM (SELECT CAST(count(*) AS BIGINT) AS payments,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS total_sales,
             CAST(sum(amount) * 100 AS HUGEINT) AS c, count(amount) AS n
      FROM payment) s
