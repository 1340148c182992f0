-- Final state of the ingested lines table: one row per line.
SELECT DISTINCT order_details_id, order_id, order_date, order_time, item_id FROM order_details
