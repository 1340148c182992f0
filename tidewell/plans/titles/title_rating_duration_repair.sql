-- Stage rows with durations cleared from rating.
WITH raw AS (SELECT DISTINCT * FROM titles),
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
SELECT show_id, type, title, date_added, release_year,
       CASE WHEN regexp_matches(trim(rating), '^[0-9]+ (min|seasons?)$', 'i') THEN NULL ELSE rating END AS rating,
       duration, description
FROM stage
