SELECT CAST(count(*) AS BIGINT) AS below_average_count
FROM (SELECT salary, sum(salary) OVER (PARTITION BY position_title) AS s,
             count(salary) OVER (PARTITION BY position_title) AS n
      FROM employees) t
WHERE salary IS NOT NULL AND salary * n < s
