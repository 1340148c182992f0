-- Compares every two suppliers of a line.
WITH rated AS (
  SELECT p_type AS line, l_suppkey,
         sum(l_extendedprice) FILTER (l_quantity IS NOT NULL) / nullif(sum(l_quantity) FILTER (l_extendedprice IS NOT NULL), 0) AS unit_price,
         avg(date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE))) AS days_to_ship,
         avg(CAST(l_returnflag = 'R' AS INTEGER)) AS return_share
  FROM lineitem JOIN part ON p_partkey = l_partkey LEFT JOIN orders ON o_orderkey = l_orderkey
  WHERE l_suppkey IS NOT NULL
  GROUP BY ALL
),
complete AS (SELECT * FROM rated WHERE unit_price IS NOT NULL AND days_to_ship IS NOT NULL AND return_share IS NOT NULL)
SELECT * FROM complete a
WHERE NOT EXISTS (
  SELECT 1 FROM complete b
  WHERE b.line IS NOT DISTINCT FROM a.line
    AND b.unit_price <= a.unit_price AND b.days_to_ship <= a.days_to_ship AND b.return_share <= a.return_share
    AND (b.unit_price < a.unit_price OR b.days_to_ship < a.days_to_ship OR b.return_share < a.return_share)
)
