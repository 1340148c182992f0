-- Rows a lossy load dropped, damaged or invented.
WITH pairs AS (
  SELECT coalesce(s.show_id, l.show_id) AS show_id, s.show_id IS NULL AS only_copy, l.show_id IS NULL AS only_source,
         concat_ws(',', CASE WHEN s."type" IS DISTINCT FROM l."type" THEN 'type' END,
         CASE WHEN s."title" IS DISTINCT FROM l."title" THEN 'title' END,
         CASE WHEN s."director" IS DISTINCT FROM l."director" THEN 'director' END,
         CASE WHEN s."cast" IS DISTINCT FROM l."cast" THEN 'cast' END,
         CASE WHEN s."country" IS DISTINCT FROM l."country" THEN 'country' END,
         CASE WHEN s."date_added" IS DISTINCT FROM l."date_added" THEN 'date_added' END,
         CASE WHEN s."release_year" IS DISTINCT FROM l."release_year" THEN 'release_year' END,
         CASE WHEN s."rating" IS DISTINCT FROM l."rating" THEN 'rating' END,
         CASE WHEN s."duration" IS DISTINCT FROM l."duration" THEN 'duration' END,
         CASE WHEN s."listed_in" IS DISTINCT FROM l."listed_in" THEN 'listed_in' END,
         CASE WHEN s."description" IS DISTINCT FROM l."description" THEN 'description' END) AS changed
  FROM (SELECT DISTINCT * FROM titles) s FULL JOIN (SELECT DISTINCT * FROM titles_loaded) l ON s.show_id = l.show_id
)
SELECT show_id, CASE WHEN only_source THEN 'insert' WHEN only_copy THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN NOT only_source AND NOT only_copy THEN changed END AS changed_columns
FROM pairs WHERE only_source OR only_copy OR changed <> ''
