WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions ORDER BY company ASC NULLS FIRST, location ASC NULLS FIRST, industry ASC NULLS FIRST, total_laid_off ASC NULLS FIRST, percentage_laid_off ASC NULLS FIRST, date ASC NULLS FIRST, stage ASC NULLS FIRST, country ASC NULLS FIRST, funds_raised_millions ASC NULLS FIRST) AS rn FROM layoffs) n
  WHERE rn = 1),
keyed AS (
  SELECT lower(strip_accents(trim(company))) AS company_key, CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS d, total_laid_off FROM kept),
per_year AS (
  SELECT CAST(year(d) AS INTEGER) AS year, company_key,
         CAST(coalesce(sum(total_laid_off), 0) AS BIGINT) AS laid_off
  FROM keyed WHERE company_key IS NOT NULL AND company_key <> '' AND d IS NOT NULL
  GROUP BY 1, 2)
SELECT year, company_key, laid_off, company_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY laid_off DESC) AS INTEGER) AS company_rank
  FROM per_year) r
WHERE company_rank <= 5
