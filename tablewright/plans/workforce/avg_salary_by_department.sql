SELECT department, CAST(CAST(CASE WHEN n = 0 THEN NULL ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_salary
FROM (SELECT d.department, CAST(sum(e.salary) * 100 AS HUGEINT) AS c, count(e.salary) AS n
      FROM employees e JOIN departments d ON e.department_id = d.department_id
      GROUP BY d.department) s
