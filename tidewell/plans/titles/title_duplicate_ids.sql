-- Ids on more than one raw row.
SELECT show_id, count(*) AS n FROM titles GROUP BY show_id HAVING count(*) > 1
