-- NULL mask of every row.
SELECT show_id, "type" IS NULL AS "type", "title" IS NULL AS "title", "director" IS NULL AS "director", "cast" IS NULL AS "cast", "country" IS NULL AS "country", "date_added" IS NULL AS "date_added", "release_year" IS NULL AS "release_year", "rating" IS NULL AS "rating", "duration" IS NULL AS "duration", "listed_in" IS NULL AS "listed_in", "description" IS NULL AS "description" FROM titles
