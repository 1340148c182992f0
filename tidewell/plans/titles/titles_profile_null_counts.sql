-- NULL cells per column.
SELECT 'show_id' AS column_name, count(*) FILTER (WHERE "show_id" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'type' AS column_name, count(*) FILTER (WHERE "type" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE "title" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'director' AS column_name, count(*) FILTER (WHERE "director" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'cast' AS column_name, count(*) FILTER (WHERE "cast" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'date_added' AS column_name, count(*) FILTER (WHERE "date_added" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'release_year' AS column_name, count(*) FILTER (WHERE "release_year" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'rating' AS column_name, count(*) FILTER (WHERE "rating" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'duration' AS column_name, count(*) FILTER (WHERE "duration" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'listed_in' AS column_name, count(*) FILTER (WHERE "listed_in" IS NULL) AS null_count FROM titles
UNION ALL
SELECT 'description' AS column_name, count(*) FILTER (WHERE "description" IS NULL) AS null_count FROM titles
