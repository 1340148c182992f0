-- Country bridge with imputed director countries.
WITH directors AS (
  SELECT show_id, trim(tok) AS "director" FROM (
    SELECT show_id, unnest(string_split("director", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "director" FROM titles) WHERE "director" IS NOT NULL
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
)
SELECT * FROM imputed
