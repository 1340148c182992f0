-- Movies per director and year added.
WITH raw AS (SELECT DISTINCT * FROM titles),
directors AS (
  SELECT show_id, trim(tok) AS "director" FROM (
    SELECT show_id, unnest(string_split("director", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "director" FROM titles) WHERE "director" IS NOT NULL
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
dmy AS (
  SELECT min(d.director) AS director, CAST(year(m.date_added) AS INTEGER) AS date_year, count(*) AS no_of_movies
  FROM directors d JOIN movies m USING (show_id)
  GROUP BY lower(rtrim(d.director)), year(m.date_added)
)
SELECT * FROM dmy ORDER BY no_of_movies DESC
