SELECT CAST(row_number() OVER (ORDER BY CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END ASC NULLS LAST, company ASC NULLS LAST,
         location ASC NULLS LAST, industry ASC NULLS LAST, stage ASC NULLS LAST, country ASC NULLS LAST,
         total_laid_off ASC NULLS LAST, percentage_laid_off ASC NULLS LAST,
         funds_raised_millions ASC NULLS LAST, date ASC NULLS LAST) AS BIGINT) AS layoff_id,
       company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions
FROM layoffs
