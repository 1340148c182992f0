-- Cast bridge.
WITH casts AS (
  SELECT show_id, trim(tok) AS "cast" FROM (
    SELECT show_id, unnest(string_split("cast", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "cast" FROM titles) WHERE "cast" IS NOT NULL
  )
)
SELECT * FROM casts
