-- Price range of the Italian dishes.
SELECT max(price) AS max_price, min(price) AS min_price
FROM menu_items WHERE lower(rtrim(category)) = 'italian'
