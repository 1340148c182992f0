-- Rows that name a company.
SELECT count(company) AS n FROM layoffs
