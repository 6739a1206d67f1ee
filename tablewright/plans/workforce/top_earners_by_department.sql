SELECT emp_id, position_title, department, salary
FROM (SELECT e.emp_id, e.position_title, d.department, e.salary,
             rank() OVER (PARTITION BY d.department ORDER BY e.salary DESC NULLS FIRST) AS rnk
      FROM employees e JOIN departments d ON e.department_id = d.department_id) r
WHERE rnk = 1
