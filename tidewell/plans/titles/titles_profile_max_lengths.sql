-- Longest value of each column in characters.
SELECT 1 AS position, 'show_id' AS column_name, CAST(max(length(CAST("show_id" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 2 AS position, 'type' AS column_name, CAST(max(length(CAST("type" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 3 AS position, 'title' AS column_name, CAST(max(length(CAST("title" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 4 AS position, 'director' AS column_name, CAST(max(length(CAST("director" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 5 AS position, 'cast' AS column_name, CAST(max(length(CAST("cast" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 6 AS position, 'country' AS column_name, CAST(max(length(CAST("country" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 7 AS position, 'date_added' AS column_name, CAST(max(length(CAST("date_added" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 8 AS position, 'release_year' AS column_name, CAST(max(length(CAST("release_year" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 9 AS position, 'rating' AS column_name, CAST(max(length(CAST("rating" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 10 AS position, 'duration' AS column_name, CAST(max(length(CAST("duration" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 11 AS position, 'listed_in' AS column_name, CAST(max(length(CAST("listed_in" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
UNION ALL
SELECT 12 AS position, 'description' AS column_name, CAST(max(length(CAST("description" AS VARCHAR))) AS INTEGER) AS max_length FROM titles
