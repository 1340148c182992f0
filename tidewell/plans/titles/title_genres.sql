-- Genre bridge.
WITH genres AS (
  SELECT show_id, trim(tok) AS "listed_in" FROM (
    SELECT show_id, unnest(string_split("listed_in", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "listed_in" FROM titles) WHERE "listed_in" IS NOT NULL
  )
)
SELECT * FROM genres
