-- Pairs of different dishes held by at least 10 common orders; each line counted once.
WITH lines AS (
    SELECT DISTINCT order_id, item_id
    FROM (SELECT DISTINCT order_details_id, order_id, item_id FROM order_details)
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
HAVING count(*) >= 10
