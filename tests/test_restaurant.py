"""Restaurant reports checked against their SQL over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidewell.jobs import restaurant as jobs
from tidewell.plans import reference_sql
from tidewell.plans import restaurant as plan

EXACT = [
    "menu_listing", "menu_item_count", "menu_price_range", "category_item_count",
    "category_price_range", "items_per_category", "avg_price_per_category", "order_listing",
    "order_date_range", "order_count", "ordered_item_count", "items_per_order", "large_order_count",
    "order_lines", "item_popularity", "top_orders_by_spend", "order_category_mix",
    "orders_category_mix", "item_pair_affinity", "most_and_least_ordered_items", "category_revenue_share",
    "daily_revenue_running_total", "hourly_category_demand", "restaurant_top_orders_drilldown",
]
ORDERED = {"items_per_order": "item_count", "top_orders_by_spend": "order_id",
           "orders_category_mix": "order_id", "restaurant_top_orders_drilldown": "order_id"}


def test_many_lines_are_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(plan, "LINES_PER_TASK", 100)
    details = spark.read.parquet(f"{sf0001}/order_details.parquet")
    tasks = -(-details.count() // 100)
    for dealt_by in ("order_details_id", "order_id"):
        lines = plan.unique_lines(details, dealt_by=dealt_by)
        assert tasks > 8 and f", {tasks})" in lines._jdf.queryExecution().executedPlan().toString()
        assert lines.count() == details.distinct().count()
    for name in ("top_orders_by_spend", "hourly_category_demand"):
        assert assert_same(getattr(jobs, name)(spark, sf0001), sf0001, reference_sql("restaurant", name)) > 0
