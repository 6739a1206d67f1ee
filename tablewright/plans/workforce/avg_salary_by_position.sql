SELECT position_title, CAST(CAST(CASE WHEN n = 0 THEN NULL ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_salary
FROM (SELECT position_title, CAST(sum(salary) * 100 AS HUGEINT) AS c, count(salary) AS n
      FROM employees GROUP BY position_title) s
