SELECT start_date, salary,
       CAST(sum(salary) OVER (ORDER BY start_date) AS DECIMAL(18,2)) AS running_total
FROM employees
WHERE start_date > DATE '2018-12-31'
ORDER BY start_date
