-- Raw rows of one company, compared ignoring case and trailing spaces.
SELECT * FROM layoffs WHERE lower(rtrim(company)) = 'casper'
