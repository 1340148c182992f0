-- Highest and lowest price.
SELECT max(price) AS max_price, min(price) AS min_price FROM menu_items
