-- Director bridge.
WITH directors AS (
  SELECT show_id, trim(tok) AS "director" FROM (
    SELECT show_id, unnest(string_split("director", ',')) AS tok
    FROM (SELECT DISTINCT show_id, "director" FROM titles) WHERE "director" IS NOT NULL
  )
)
SELECT * FROM directors
