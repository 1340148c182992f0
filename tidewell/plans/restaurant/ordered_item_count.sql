-- Distinct lines that name a dish.
SELECT count(item_id) AS n FROM (SELECT DISTINCT order_details_id, item_id FROM order_details)
