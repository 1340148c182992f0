-- Blank-industry rows paired with NULL-industry rows of the same company.
WITH ranked AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions, CAST(row_number() OVER (PARTITION BY lower(rtrim(company)), lower(rtrim(location)), lower(rtrim(industry)), lower(rtrim(total_laid_off)), lower(rtrim(date)), lower(rtrim(stage)), lower(rtrim(country)), lower(rtrim(funds_raised_millions)) ORDER BY percentage_laid_off ASC NULLS LAST, company ASC NULLS LAST, location ASC NULLS LAST, industry ASC NULLS LAST, total_laid_off ASC NULLS LAST, percentage_laid_off ASC NULLS LAST, date ASC NULLS LAST, stage ASC NULLS LAST, country ASC NULLS LAST, funds_raised_millions ASC NULLS LAST) AS INTEGER) AS rn
  FROM layoffs
),
dedup AS (SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM ranked WHERE rn = 1),
trimmed AS (SELECT trim(company) AS company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM dedup),
canonical AS (SELECT company, location, CASE WHEN lower(industry) LIKE 'crypto%' THEN 'Crypto' ELSE industry END AS industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM trimmed),
countries AS (SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, CASE WHEN lower(country) LIKE 'united states%' THEN rtrim(country, '.') ELSE country END AS country, funds_raised_millions FROM canonical),
sentinels AS (SELECT company, location, industry, CASE WHEN lower(rtrim(total_laid_off)) = 'null' THEN NULL ELSE total_laid_off END AS total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM countries)
SELECT a.industry AS industry_1, b.industry AS industry_2 FROM sentinels a JOIN sentinels b ON lower(rtrim(a.company)) = lower(rtrim(b.company)) WHERE rtrim(a.industry) = '' AND b.industry IS NULL
