-- Distinct orders.
SELECT count(DISTINCT order_id) AS n FROM order_details
