-- Distinct titles, movies and series per actor.
WITH raw AS (SELECT DISTINCT * FROM titles),
casts AS (
  SELECT show_id, trim(tok) AS "cast" FROM (
    SELECT show_id, unnest(string_split("cast", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "cast" FROM titles) WHERE "cast" IS NOT NULL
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
)
SELECT min(c."cast") AS actor, count(DISTINCT show_id) AS no_of_titles,
       count(DISTINCT CASE WHEN lower(rtrim(s.type)) = 'movie' THEN show_id END) AS no_of_movies,
       count(DISTINCT CASE WHEN lower(rtrim(s.type)) = 'tv show' THEN show_id END) AS no_of_tvshows
FROM casts c JOIN stage s USING (show_id)
WHERE lower(rtrim(c."cast")) <> ''
GROUP BY lower(rtrim(c."cast"))
