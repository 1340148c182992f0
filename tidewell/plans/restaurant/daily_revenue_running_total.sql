-- Revenue per day and its running total.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
),
daily AS (
  SELECT order_date, CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS revenue
  FROM order_lines GROUP BY order_date
)
SELECT order_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date) AS DECIMAL(20, 2)) AS running_revenue
FROM daily
