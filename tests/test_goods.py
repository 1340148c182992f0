"""Goods reports against their SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from tidewell.jobs import goods
from tidewell.plans import reference_sql
from tidewell.plans.goods import monthly_reach, reach_of_spans


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_products_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(goods.goods_top_products(spark, data_dir), data_dir, reference_sql("goods", "goods_top_products")) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_market_report_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = goods.goods_market_report(spark, data_dir)
    assert assert_same(report, data_dir, reference_sql("goods", "goods_market_report")) > 0
    sold = spark.read.parquet(f"{data_dir}/lineitem.parquet").agg(F.sum("l_quantity")).first()[0]
    assert report.agg(F.sum("units")).first()[0] == sold


EXACT_REACH = """
WITH bought AS (
  SELECT n_name AS market, CAST(date_trunc('month', o_orderdate) AS DATE) AS bought_in, o_custkey AS buyer
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
ends AS (
  SELECT CAST(unnest(generate_series((SELECT min(bought_in) FROM bought), (SELECT max(bought_in) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS last_month
),
spans AS (SELECT unnest([1, 3, 12]) AS n)
SELECT false, market, last_month, n, count(DISTINCT buyer) FROM bought, ends, spans
WHERE bought_in BETWEEN last_month - to_months(n - 1) AND last_month GROUP BY ALL
UNION ALL
SELECT true, NULL, last_month, n, count(DISTINCT buyer) FROM bought, ends, spans
WHERE bought_in BETWEEN last_month - to_months(n - 1) AND last_month GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_reach_is_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {tuple(r[:4]): r[4] for r in duckdb_rows(data_dir, EXACT_REACH)[1]}
    found = {tuple(r)[:4]: r.customers for r in goods.goods_customer_reach(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(found[key] - n) <= (0.05 * n if n >= 20 else 1)


def test_stored_sketches_answer_other_spans(spark, sf001):
    monthly = monthly_reach(*(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("orders", "customer", "nation")))
    months = monthly.select("month").distinct().count()
    buyers = spark.read.parquet(f"{sf001}/orders.parquet").select("o_custkey").where("o_custkey IS NOT NULL").distinct().count()
    ever = reach_of_spans(monthly, [months]).where("all_markets").orderBy(F.desc("last_month")).first().customers
    assert abs(ever - buyers) <= 0.05 * buyers
    assert reach_of_spans(monthly.where("false")).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_supplier_choices_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(goods.supplier_choices(spark, data_dir), data_dir, reference_sql("goods", "supplier_choices")) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_cohorts_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cohorts = goods.goods_customer_cohorts(spark, data_dir)
    assert assert_same(cohorts, data_dir, reference_sql("goods", "goods_customer_cohorts")) > 0
    assert cohorts.where("cohort_year = sales_year AND retention <> 1").count() == 0
