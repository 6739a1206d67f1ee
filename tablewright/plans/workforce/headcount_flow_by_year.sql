-- Hires by start year, leavers by end year, and the running headcount at each year's end.
WITH events AS (
    SELECT year(start_date) AS year, 1 AS hire, 0 AS leave FROM employees WHERE start_date IS NOT NULL
    UNION ALL
    SELECT year(end_date), 0, 1 FROM employees WHERE end_date IS NOT NULL),
per_year AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(sum(hire) AS BIGINT) AS hires, CAST(sum(leave) AS BIGINT) AS leavers
    FROM events GROUP BY year)
SELECT year, hires, leavers, hires - leavers AS net_change,
       CAST(sum(hires - leavers) OVER (ORDER BY year) AS BIGINT) AS headcount_end
FROM per_year
