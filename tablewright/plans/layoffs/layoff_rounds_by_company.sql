WITH reports AS (
  SELECT DISTINCT lower(strip_accents(company)) AS k_1, lower(strip_accents(location)) AS k_2,
         lower(strip_accents(industry)) AS k_3, total_laid_off AS k_4,
         lower(strip_accents(percentage_laid_off)) AS k_5, lower(strip_accents(date)) AS k_6,
         lower(strip_accents(stage)) AS k_7, lower(strip_accents(country)) AS k_8,
         funds_raised_millions AS k_9 FROM layoffs),
per_day AS (
  SELECT trim(k_1) AS company_key, CAST(try_strptime(k_6, '%m/%d/%Y') AS DATE) AS round_date,
         CAST(coalesce(sum(k_4), 0) AS BIGINT) AS laid_off
  FROM reports GROUP BY ALL)
SELECT company_key, round_date, CAST(row_number() OVER w AS INT) AS round_number,
       CAST(round_date - lag(round_date) OVER w AS INT) AS days_since_previous, laid_off,
       CAST(sum(laid_off) OVER w AS BIGINT) AS laid_off_so_far
FROM per_day WHERE company_key <> '' AND round_date IS NOT NULL
WINDOW w AS (PARTITION BY company_key ORDER BY round_date)
