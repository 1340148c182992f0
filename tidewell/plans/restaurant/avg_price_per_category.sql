-- Mean price per category, six decimal places.
SELECT min(category) AS category, CAST(round(avg(price), 6) AS DECIMAL(14, 6)) AS avg_price
FROM menu_items GROUP BY lower(rtrim(category))
