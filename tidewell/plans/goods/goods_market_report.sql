-- Yearly sales, share and growth of every market.
WITH sales AS (
  SELECT n_name AS market, CAST(year(o_orderdate) AS INTEGER) AS sales_year,
         coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0)) AS amount, coalesce(l_quantity, 0) AS units
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
  LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
),
yearly AS (SELECT market, sales_year, sum(amount) AS net_sales, sum(units) AS units FROM sales GROUP BY 1, 2),
totals AS (SELECT sales_year, sum(net_sales) AS total FROM yearly GROUP BY 1)
SELECT y.market, y.sales_year, y.net_sales, y.units,
       y.net_sales / nullif(t.total, 0) AS share, y.net_sales / nullif(p.net_sales, 0) - 1 AS growth
FROM yearly y LEFT JOIN totals t ON y.sales_year IS NOT DISTINCT FROM t.sales_year
LEFT JOIN yearly p ON p.market IS NOT DISTINCT FROM y.market AND p.sales_year = y.sales_year - 1
