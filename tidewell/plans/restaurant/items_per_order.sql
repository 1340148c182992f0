-- Non-null items per order, largest first.
SELECT count(item_id) AS item_count, order_id
FROM (SELECT DISTINCT * FROM order_details)
GROUP BY order_id ORDER BY item_count DESC, order_id
