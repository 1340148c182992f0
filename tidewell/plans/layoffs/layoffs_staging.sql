-- The working copy holds every raw row, unchanged.
SELECT company, location, industry, total_laid_off, percentage_laid_off, "date", stage, country, funds_raised_millions
FROM layoffs
