-- Truncated mean minutes per genre.
WITH raw AS (SELECT DISTINCT * FROM titles),
genres AS (
  SELECT show_id, trim(tok) AS "listed_in" FROM (
    SELECT show_id, unnest(string_split("listed_in", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "listed_in" FROM titles) WHERE "listed_in" IS NOT NULL
  )
),
dedup AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY lower(rtrim(title)), lower(rtrim(type))
                                      ORDER BY "show_id" ASC NULLS LAST, "type" ASC NULLS LAST, "title" ASC NULLS LAST, "director" ASC NULLS LAST, "cast" ASC NULLS LAST, "country" ASC NULLS LAST, "date_added" ASC NULLS LAST, "release_year" ASC NULLS LAST, "rating" ASC NULLS LAST, "duration" ASC NULLS LAST, "listed_in" ASC NULLS LAST, "description" ASC NULLS LAST) AS INTEGER) AS rnk
    FROM raw
  ) WHERE rnk = 1
),
stage AS (
  SELECT show_id, type, title,
         coalesce(try_strptime(trim(date_added), '%B %-d, %Y'), try_strptime(trim(date_added), '%-m/%-d/%Y'),
                  try_strptime(trim(date_added), '%Y-%m-%d'))::DATE AS date_added,
         release_year, rating, coalesce(duration, rating) AS duration, description
  FROM dedup
),
movies AS (SELECT * FROM stage WHERE lower(rtrim(type)) = 'movie'),
minutes AS (SELECT *, TRY_CAST(trim(replace(duration, ' min', '')) AS INTEGER) AS duration_minutes FROM movies)
SELECT min(g.listed_in) AS listed_in,
       CAST(sum(duration_minutes) // count(duration_minutes) AS INTEGER) AS avg_duration
FROM minutes JOIN genres g USING (show_id) GROUP BY lower(rtrim(g.listed_in))
