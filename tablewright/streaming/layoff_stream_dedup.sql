SELECT DISTINCT * FROM layoffs
