SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions, CAST(row_num AS INTEGER) AS row_num
FROM (SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions ORDER BY company ASC NULLS FIRST, location ASC NULLS FIRST, industry ASC NULLS FIRST, total_laid_off ASC NULLS FIRST, percentage_laid_off ASC NULLS FIRST, date ASC NULLS FIRST, stage ASC NULLS FIRST, country ASC NULLS FIRST, funds_raised_millions ASC NULLS FIRST) AS row_num FROM layoffs) t
WHERE row_num > 1
