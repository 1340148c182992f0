-- People laid off and events per country and year.
WITH ranked AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions, CAST(row_number() OVER (PARTITION BY lower(rtrim(company)), lower(rtrim(location)), lower(rtrim(industry)), lower(rtrim(total_laid_off)), lower(rtrim(date)), lower(rtrim(stage)), lower(rtrim(country)), lower(rtrim(funds_raised_millions)) ORDER BY percentage_laid_off ASC NULLS LAST, company ASC NULLS LAST, location ASC NULLS LAST, industry ASC NULLS LAST, total_laid_off ASC NULLS LAST, percentage_laid_off ASC NULLS LAST, date ASC NULLS LAST, stage ASC NULLS LAST, country ASC NULLS LAST, funds_raised_millions ASC NULLS LAST) AS INTEGER) AS rn
  FROM layoffs
),
dedup AS (SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM ranked WHERE rn = 1),
trimmed AS (SELECT trim(company) AS company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM dedup),
canonical AS (SELECT company, location, CASE WHEN lower(industry) LIKE 'crypto%' THEN 'Crypto' ELSE industry END AS industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM trimmed),
countries AS (SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, CASE WHEN lower(country) LIKE 'united states%' THEN rtrim(country, '.') ELSE country END AS country, funds_raised_millions FROM canonical),
isentinels AS (SELECT company, location, CASE WHEN rtrim(industry) = '' THEN NULL ELSE industry END AS industry, CASE WHEN lower(rtrim(total_laid_off)) = 'null' THEN NULL ELSE total_laid_off END AS total_laid_off, CASE WHEN lower(rtrim(percentage_laid_off)) = 'null' THEN NULL ELSE percentage_laid_off END AS percentage_laid_off, date, stage, country, funds_raised_millions FROM countries),
idonors AS (
  SELECT lower(rtrim(company)) AS k, min(industry) AS donor
  FROM isentinels WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1
),
ifilled AS (SELECT company, location, coalesce(s.industry, d.donor) AS industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions FROM isentinels s LEFT JOIN idonors d ON lower(rtrim(s.company)) = d.k),
intended AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, coalesce(try_strptime(trim(date), '%-m/%-d/%Y'), try_strptime(trim(date), '%m/%d/%Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS date, stage, country, funds_raised_millions
  FROM ifilled WHERE NOT ((total_laid_off IS NULL OR lower(rtrim(total_laid_off)) = 'null') AND (percentage_laid_off IS NULL OR lower(rtrim(percentage_laid_off)) = 'null'))
)
SELECT min(country) AS country, CAST(year(date) AS INTEGER) AS layoff_year, count(*) AS events, CAST(sum(try_cast(total_laid_off AS BIGINT)) AS BIGINT) AS total_laid_off FROM intended GROUP BY lower(rtrim(country)), year(date)
