WITH dated AS (
  SELECT o_orderkey, o_custkey, year(o_orderdate) AS sales_year,
         min(year(o_orderdate)) OVER (PARTITION BY o_custkey) AS cohort_year
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
won AS (SELECT cohort_year, count(DISTINCT o_custkey) AS n FROM dated GROUP BY cohort_year)
SELECT CAST(cohort_year AS INT) AS cohort_year, CAST(sales_year AS INT) AS sales_year,
       count(DISTINCT o_custkey) AS customers, count(DISTINCT o_custkey) / any_value(n) AS retention,
       count(DISTINCT o_orderkey) AS orders,
       coalesce(sum(CASE WHEN l_extendedprice IS NULL THEN 0 ELSE l_extendedprice * (1 - coalesce(l_discount, 0)) END), 0) AS net_sales
FROM dated JOIN won USING (cohort_year) LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY cohort_year, sales_year
