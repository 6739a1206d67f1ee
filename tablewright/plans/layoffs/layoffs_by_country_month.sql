WITH rows AS (
  SELECT CASE WHEN starts_with(country, 'United States') THEN rtrim(country, '.') ELSE country END AS country,
         date_trunc('month', CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END)::DATE AS month, total_laid_off
  FROM layoffs),
monthly AS (
  SELECT country, month, CAST(coalesce(sum(total_laid_off), 0) AS BIGINT) AS laid_off
  FROM rows WHERE country IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
SELECT country, month, laid_off,
       CAST(sum(laid_off) OVER (PARTITION BY country ORDER BY month) AS BIGINT) AS running_laid_off
FROM monthly
