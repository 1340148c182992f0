-- One row per folded (title, type), lowest show_id as text.
WITH raw AS (SELECT DISTINCT * FROM titles),
dedup AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY lower(rtrim(title)), lower(rtrim(type))
                                      ORDER BY "show_id" ASC NULLS LAST, "type" ASC NULLS LAST, "title" ASC NULLS LAST, "director" ASC NULLS LAST, "cast" ASC NULLS LAST, "country" ASC NULLS LAST, "date_added" ASC NULLS LAST, "release_year" ASC NULLS LAST, "rating" ASC NULLS LAST, "duration" ASC NULLS LAST, "listed_in" ASC NULLS LAST, "description" ASC NULLS LAST) AS INTEGER) AS rnk
    FROM raw
  ) WHERE rnk = 1
)
SELECT "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating", "duration", "listed_in", "description", rnk FROM dedup
