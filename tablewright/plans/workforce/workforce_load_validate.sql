WITH e AS (SELECT *, count(*) OVER (PARTITION BY emp_id) AS k FROM employees),
d AS (SELECT *, count(*) OVER (PARTITION BY department_id) AS k FROM departments)
SELECT 'employees' AS table_name, CAST(emp_id AS BIGINT) AS row_id, 'primary_key' AS rule FROM e WHERE emp_id IS NULL OR k > 1
UNION ALL SELECT 'employees', emp_id, 'not_null:first_name' FROM employees WHERE first_name IS NULL
UNION ALL SELECT 'employees', emp_id, 'not_null:last_name' FROM employees WHERE last_name IS NULL
UNION ALL SELECT 'employees', emp_id, 'not_null:position_title' FROM employees WHERE position_title IS NULL
UNION ALL SELECT 'employees', emp_id, 'not_null:start_date' FROM employees WHERE start_date IS NULL
UNION ALL SELECT 'employees', emp_id, 'not_null:birth_date' FROM employees WHERE birth_date IS NULL
UNION ALL SELECT 'employees', emp_id, 'not_null:department_id' FROM employees WHERE department_id IS NULL
UNION ALL SELECT 'employees', emp_id, 'birth_check' FROM employees WHERE birth_date >= DATE '2025-01-01'
UNION ALL SELECT 'departments', department_id, 'primary_key' FROM d WHERE department_id IS NULL OR k > 1
UNION ALL SELECT 'departments', department_id, 'not_null:department' FROM departments WHERE department IS NULL
UNION ALL SELECT 'departments', department_id, 'not_null:division' FROM departments WHERE division IS NULL
