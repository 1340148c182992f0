-- Rows whose folded title is shared, by title.
WITH raw AS (SELECT DISTINCT * FROM titles)
SELECT * FROM raw
WHERE title IS NOT NULL AND lower(rtrim(title)) IN (
  SELECT lower(rtrim(title)) FROM raw WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
ORDER BY title, show_id
