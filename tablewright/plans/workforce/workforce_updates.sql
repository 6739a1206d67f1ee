WITH promoted AS (
  SELECT emp_id, first_name, last_name,
         CASE WHEN first_name = 'Tavi' AND last_name = 'Rundqvist' THEN 'Senior SQL Analyst'
              ELSE position_title END AS position_title,
         CASE WHEN first_name = 'Tavi' AND last_name = 'Rundqvist' THEN CAST(7200.00 AS DECIMAL(8,2))
              ELSE salary END AS salary,
         start_date, birth_date, store_id, department_id, manager_id, end_date
  FROM employees),
renamed AS (
  SELECT * REPLACE (CASE WHEN position_title = 'Customer Support' THEN 'Customer Specialist'
                         ELSE position_title END AS position_title)
  FROM promoted)
SELECT emp_id, first_name, last_name, position_title,
       CASE WHEN position_title IN ('SQL Analyst', 'Senior SQL Analyst')
            THEN CAST(round(salary * 1.06, 2) AS DECIMAL(8,2)) ELSE salary END AS salary,
       start_date, birth_date, store_id, department_id, manager_id, end_date
FROM renamed
