-- Orders with more than 12 non-null items.
SELECT count(*) AS n FROM (
  SELECT order_id FROM (SELECT DISTINCT * FROM order_details)
  GROUP BY order_id HAVING count(item_id) > 12
)
