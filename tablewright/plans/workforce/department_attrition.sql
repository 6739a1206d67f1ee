-- Leavers (rows with an end date) per department; tenure only where the end is not before the start.
SELECT d.division, d.department,
       CAST(count(*) AS BIGINT) AS headcount,
       CAST(count(e.end_date) AS BIGINT) AS leavers,
       count(e.end_date) / count(*) AS attrition_rate,
       CAST(quantile_cont(datediff('day', e.start_date, e.end_date), 0.5)
            FILTER (WHERE e.end_date >= e.start_date) AS DOUBLE) AS leaver_median_tenure_days
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.division, d.department
