-- The three products with most units in every product line and year.
WITH sold AS (
    SELECT p.p_type AS line, CAST(year(o.o_orderdate) AS INTEGER) AS sales_year, p.p_partkey,
           p.p_name AS product_name, SUM(COALESCE(CAST(l.l_quantity AS DOUBLE), 0)) AS units
    FROM lineitem l
    JOIN orders o ON o.o_orderkey = l.l_orderkey
    JOIN part p ON p.p_partkey = l.l_partkey
    WHERE o.o_orderdate IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line, sales_year ORDER BY units DESC, p_partkey) AS position
    FROM sold
)
SELECT line, sales_year, CAST(position AS INTEGER) AS position, p_partkey, product_name, units
FROM ranked
WHERE position <= 3
