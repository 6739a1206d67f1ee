SELECT department, CAST(total AS DECIMAL(18,2)) AS total_salary, CAST(n AS BIGINT) AS headcount,
       CAST(CAST(CASE WHEN n = 0 THEN NULL ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) END
                 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS cost_per_head
FROM (SELECT d.department, coalesce(sum(e.salary), 0) AS total,
             CAST(coalesce(sum(e.salary), 0) * 100 AS HUGEINT) AS c, count(DISTINCT e.emp_id) AS n
      FROM employees e JOIN departments d ON e.department_id = d.department_id
      WHERE e.end_date IS NULL
      GROUP BY d.department) s
