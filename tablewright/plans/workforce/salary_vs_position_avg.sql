SELECT emp_id, first_name, last_name, position_title, salary, CAST(CAST(CASE WHEN n = 0 THEN NULL ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_position_salary
FROM (SELECT *, CAST(sum(salary) OVER (PARTITION BY position_title) * 100 AS HUGEINT) AS c,
             count(salary) OVER (PARTITION BY position_title) AS n
      FROM employees) s
ORDER BY emp_id
