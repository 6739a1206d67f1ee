SELECT emp_id, first_name, position_title, salary
FROM (SELECT *, rank() OVER (PARTITION BY position_title ORDER BY salary DESC NULLS FIRST) AS rnk
      FROM employees) r
WHERE rnk = 1
