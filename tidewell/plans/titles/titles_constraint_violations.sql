-- Rows breaking the key and width rules.
SELECT * FROM (
SELECT 'key_null' AS rule, 'show_id' AS column_name, count(*) FILTER (WHERE show_id IS NULL) AS n FROM titles
UNION ALL
SELECT 'key_repeat', 'show_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM titles WHERE show_id IS NOT NULL GROUP BY show_id HAVING count(*) > 1)
UNION ALL
SELECT 'width', 'show_id', count(*) FILTER (WHERE length("show_id") > 10) FROM titles
UNION ALL
SELECT 'width', 'type', count(*) FILTER (WHERE length("type") > 10) FROM titles
UNION ALL
SELECT 'width', 'title', count(*) FILTER (WHERE length("title") > 200) FROM titles
UNION ALL
SELECT 'width', 'director', count(*) FILTER (WHERE length("director") > 250) FROM titles
UNION ALL
SELECT 'width', 'cast', count(*) FILTER (WHERE length("cast") > 1000) FROM titles
UNION ALL
SELECT 'width', 'country', count(*) FILTER (WHERE length("country") > 200) FROM titles
UNION ALL
SELECT 'width', 'date_added', count(*) FILTER (WHERE length("date_added") > 50) FROM titles
UNION ALL
SELECT 'width', 'rating', count(*) FILTER (WHERE length("rating") > 10) FROM titles
UNION ALL
SELECT 'width', 'duration', count(*) FILTER (WHERE length("duration") > 10) FROM titles
UNION ALL
SELECT 'width', 'listed_in', count(*) FILTER (WHERE length("listed_in") > 100) FROM titles
UNION ALL
SELECT 'width', 'description', count(*) FILTER (WHERE length("description") > 500) FROM titles
) WHERE n > 0
