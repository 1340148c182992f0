-- Titles changed by the load.
SELECT a.show_id, a.title AS source_title, b.title AS loaded_title
FROM (SELECT DISTINCT show_id, title FROM titles) a JOIN (SELECT DISTINCT show_id, title FROM titles_loaded) b USING (show_id)
WHERE a.title IS DISTINCT FROM b.title
