WITH t AS (SELECT trim(company) AS company, industry FROM layoffs)
SELECT t1.industry AS target_null, t2.industry AS source_value
FROM t t1 JOIN t t2 ON lower(strip_accents(t1.company)) = lower(strip_accents(t2.company))
WHERE (t1.industry IS NULL OR t1.industry = ' ') AND t2.industry IS NOT NULL
