-- Italian dishes, category compared ignoring case and trailing spaces.
SELECT count(*) AS n FROM menu_items WHERE lower(rtrim(category)) = 'italian'
