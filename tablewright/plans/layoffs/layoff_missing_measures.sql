SELECT * FROM layoffs WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL
