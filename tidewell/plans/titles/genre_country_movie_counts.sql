-- Distinct movies per genre and country.
WITH raw AS (SELECT DISTINCT * FROM titles),
directors AS (
  SELECT show_id, trim(tok) AS "director" FROM (
    SELECT show_id, unnest(string_split("director", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "director" FROM titles) WHERE "director" IS NOT NULL
  )
),
genres AS (
  SELECT show_id, trim(tok) AS "listed_in" FROM (
    SELECT show_id, unnest(string_split("listed_in", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "listed_in" FROM titles) WHERE "listed_in" IS NOT NULL
  )
),
countries AS (
  SELECT show_id, trim(tok) AS "country" FROM (
    SELECT show_id, unnest(string_split("country", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "country" FROM titles) WHERE "country" IS NOT NULL
  )
),
dir_countries AS (
  SELECT lower(rtrim(d.director)) AS director_key, min(c.country) AS country
  FROM directors d JOIN countries c USING (show_id)
  GROUP BY lower(rtrim(d.director)), lower(rtrim(c.country))
),
missing AS (
  SELECT DISTINCT show_id, lower(rtrim(director)) AS director_key
  FROM titles WHERE country IS NULL AND director IS NOT NULL
),
imputed AS (
  SELECT show_id, country FROM countries
  UNION ALL
  SELECT m.show_id, dc.country FROM missing m JOIN dir_countries dc USING (director_key)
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
movies AS (SELECT * FROM stage WHERE lower(rtrim(type)) = 'movie')
SELECT min(g.listed_in) AS listed_in, min(c.country) AS country, count(DISTINCT show_id) AS no_of_movies
FROM genres g JOIN movies m USING (show_id) JOIN imputed c USING (show_id)
GROUP BY lower(rtrim(g.listed_in)), lower(rtrim(c.country))
