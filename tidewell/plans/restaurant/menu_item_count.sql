-- Number of dishes.
SELECT count(*) AS n FROM menu_items
