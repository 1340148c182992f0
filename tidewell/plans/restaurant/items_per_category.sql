-- Dishes per category, labelled by the smallest spelling.
SELECT min(category) AS category, count(*) AS n
FROM menu_items GROUP BY lower(rtrim(category))
