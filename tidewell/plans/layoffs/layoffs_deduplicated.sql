-- First row of every eight-column key.
WITH ranked AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions, CAST(row_number() OVER (PARTITION BY lower(rtrim(company)), lower(rtrim(location)), lower(rtrim(industry)), lower(rtrim(total_laid_off)), lower(rtrim(date)), lower(rtrim(stage)), lower(rtrim(country)), lower(rtrim(funds_raised_millions)) ORDER BY percentage_laid_off ASC NULLS LAST, company ASC NULLS LAST, location ASC NULLS LAST, industry ASC NULLS LAST, total_laid_off ASC NULLS LAST, percentage_laid_off ASC NULLS LAST, date ASC NULLS LAST, stage ASC NULLS LAST, country ASC NULLS LAST, funds_raised_millions ASC NULLS LAST) AS INTEGER) AS rn
  FROM layoffs
),
dedup AS (SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM ranked WHERE rn = 1)
SELECT * FROM dedup
