-- Every two titles that share a person, scored by shared people over all people of either.
WITH stage AS (
  SELECT DISTINCT show_id FROM (
    SELECT show_id, row_number() OVER (PARTITION BY lower(rtrim(title)), lower(rtrim(type)) ORDER BY show_id) AS rnk
    FROM (SELECT DISTINCT show_id, title, type FROM titles)
  ) WHERE rnk = 1
),
people AS (
  SELECT DISTINCT show_id, lower(trim(tok)) AS person
  FROM (
    SELECT show_id, unnest(string_split(director, ',')) AS tok FROM titles WHERE director IS NOT NULL
    UNION ALL
    SELECT show_id, unnest(string_split("cast", ',')) FROM titles WHERE "cast" IS NOT NULL
  )
  WHERE trim(tok) <> '' AND show_id IN (SELECT show_id FROM stage)
),
sizes AS (SELECT show_id, count(*) AS n FROM people GROUP BY show_id),
pairs AS (
  SELECT a.show_id, b.show_id AS similar_show_id, count(*) AS shared
  FROM people a JOIN people b ON a.person = b.person AND a.show_id <> b.show_id
  GROUP BY ALL
),
scored AS (
  SELECT p.show_id, similar_show_id, shared / (a.n + b.n - shared) AS score
  FROM pairs p JOIN sizes a ON a.show_id = p.show_id JOIN sizes b ON b.show_id = p.similar_show_id
)
SELECT show_id, CAST(position AS INTEGER) AS position, similar_show_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY score DESC, similar_show_id) AS position FROM scored)
WHERE position <= 10
