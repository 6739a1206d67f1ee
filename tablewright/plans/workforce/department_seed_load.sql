WITH fixed(department_id, department, division) AS (
  VALUES (1, 'Analytics', 'Business Intelligence'), (2, 'Engineering', 'Tech'), (3, 'Marketing', 'Sales'),
         (4, 'Web', 'Tech'), (5, 'Support', 'Customer Service'))
SELECT * FROM fixed
UNION ALL
SELECT DISTINCT department_id, department, division FROM departments
WHERE department_id NOT IN (SELECT department_id FROM fixed)
