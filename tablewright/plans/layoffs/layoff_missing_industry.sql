SELECT * FROM layoffs WHERE industry IS NULL OR industry = ' '
