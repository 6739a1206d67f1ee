-- Copy kept per duplicate set: the smallest raw row (NULL first); donor: smallest
-- non-blank industry of the company, else the smallest non-NULL one.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions ORDER BY company ASC NULLS FIRST, location ASC NULLS FIRST, industry ASC NULLS FIRST, total_laid_off ASC NULLS FIRST, percentage_laid_off ASC NULLS FIRST, date ASC NULLS FIRST, stage ASC NULLS FIRST, country ASC NULLS FIRST, funds_raised_millions ASC NULLS FIRST) AS rn FROM layoffs),
standard AS (
  SELECT trim(company) AS company, location,
         CASE WHEN industry ILIKE 'crypto%' THEN 'Crypto' ELSE industry END AS industry,
         total_laid_off, percentage_laid_off,
         CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
         stage,
         CASE WHEN starts_with(country, 'United States') THEN rtrim(country, '.') ELSE country END AS country,
         funds_raised_millions
  FROM numbered WHERE rn = 1),
donors AS (
  SELECT lower(strip_accents(company)) AS k,
         coalesce(min(industry) FILTER (WHERE trim(industry) <> ''), min(industry)) AS donor
  FROM standard WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1)
SELECT s.company, s.location,
       CASE WHEN (s.industry IS NULL OR s.industry = ' ') AND d.donor IS NOT NULL THEN d.donor
            ELSE s.industry END AS industry,
       s.total_laid_off, s.percentage_laid_off, s.date, s.stage, s.country, s.funds_raised_millions
FROM standard s LEFT JOIN donors d ON lower(strip_accents(s.company)) = d.k
WHERE NOT (s.total_laid_off IS NULL AND s.percentage_laid_off IS NULL)
