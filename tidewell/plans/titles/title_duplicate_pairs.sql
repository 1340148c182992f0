-- (title, type) groups held by two or more ids.
SELECT min(title) AS title, min(type) AS type
FROM (SELECT DISTINCT show_id, title, type FROM titles)
GROUP BY lower(rtrim(title)), lower(rtrim(type)) HAVING count(DISTINCT show_id) >= 2
