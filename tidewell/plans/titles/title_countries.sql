-- Country bridge before imputation.
WITH countries AS (
  SELECT show_id, trim(tok) AS "country" FROM (
    SELECT show_id, unnest(string_split("country", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "country" FROM titles) WHERE "country" IS NOT NULL
  )
)
SELECT * FROM countries
