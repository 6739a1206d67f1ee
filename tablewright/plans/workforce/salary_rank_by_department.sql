SELECT e.emp_id, e.position_title, d.department, e.salary,
       CAST(rank() OVER (PARTITION BY d.department ORDER BY e.salary DESC NULLS FIRST) AS INTEGER) AS salary_rank
FROM employees e JOIN departments d ON e.department_id = d.department_id
