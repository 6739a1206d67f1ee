SELECT * FROM layoffs
WHERE lower(strip_accents(company)) = (
  SELECT lower(strip_accents(company)) FROM layoffs WHERE company IS NOT NULL
  GROUP BY company ORDER BY count(*) DESC, company ASC LIMIT 1)
