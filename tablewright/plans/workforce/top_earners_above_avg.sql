SELECT emp_id, first_name, position_title, salary
FROM (SELECT *, rank() OVER (PARTITION BY position_title ORDER BY salary DESC NULLS FIRST) AS rnk,
             sum(salary) OVER (PARTITION BY position_title) AS s,
             count(salary) OVER (PARTITION BY position_title) AS n
      FROM employees) r
WHERE rnk = 1 AND salary IS NOT NULL AND salary * n <> s
