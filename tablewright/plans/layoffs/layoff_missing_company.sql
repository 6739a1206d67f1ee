SELECT * FROM layoffs WHERE company IS NULL OR company = ' '
