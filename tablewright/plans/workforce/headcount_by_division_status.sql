SELECT d.division,
       CAST(count(*) FILTER (WHERE e.end_date IS NULL) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE e.end_date IS NOT NULL) AS BIGINT) AS former
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.division
