"""Restaurant reports as runnable jobs over a data folder holding ``menu_items`` and ``order_details``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.plans import restaurant as plan
from tidewell.plans.restaurant import forecast
from tidewell.session import run_dir
from tidewell.sources.sinks import save_table
from tidewell.sources.tables import read_table, table_path
from tidewell.streaming.order_stream import read_lines, read_summary, run_order_stream


def _menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu_items")


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_details")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.order_lines(_details(spark, data_dir), _menu(spark, data_dir))


def menu_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.menu_listing(_menu(spark, data_dir))


def menu_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.menu_item_count(_menu(spark, data_dir))


def menu_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.menu_price_range(_menu(spark, data_dir))


def category_item_count(spark: SparkSession, data_dir: str, category: str = "Italian") -> DataFrame:
    return plan.category_item_count(_menu(spark, data_dir), category)


def category_price_range(spark: SparkSession, data_dir: str, category: str = "Italian") -> DataFrame:
    return plan.category_price_range(_menu(spark, data_dir), category)


def items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.items_per_category(_menu(spark, data_dir))


def avg_price_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.avg_price_per_category(_menu(spark, data_dir))


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.order_listing(_details(spark, data_dir))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.order_date_range(_details(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.order_count(_details(spark, data_dir))


def ordered_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.ordered_item_count(_details(spark, data_dir))


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.items_per_order(_details(spark, data_dir))


def item_pair_affinity(spark: SparkSession, data_dir: str, min_orders: int = 10) -> DataFrame:
    return plan.item_pair_affinity(_details(spark, data_dir), min_orders)


def dish_bundles(spark: SparkSession, data_dir: str, min_orders: int = 10) -> DataFrame:
    """Three or more dishes that guests order together, to offer them as menus."""
    return plan.dish_bundles(_details(spark, data_dir), min_orders)


def large_order_count(spark: SparkSession, data_dir: str, threshold: int = 12) -> DataFrame:
    return plan.large_order_count(_details(spark, data_dir), threshold)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def _counts(spark: SparkSession, data_dir: str, keys=(), line_columns=(),
            menu_columns=("item_name", "category"), dealt_by="order_details_id") -> DataFrame:
    return plan.item_line_counts(_details(spark, data_dir), _menu(spark, data_dir), keys, line_columns, menu_columns, dealt_by)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.item_popularity(_counts(spark, data_dir))


def most_and_least_ordered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.most_and_least_ordered_items(plan.item_popularity(_counts(spark, data_dir)))


def top_orders_by_spend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    lines = plan.order_lines(_details(spark, data_dir), _menu(spark, data_dir),
                             line_columns=["order_id", "item_id"], menu_columns=["price"], dealt_by="order_id")
    return plan.top_orders_by_spend(lines, k)


def _mix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.order_lines(_details(spark, data_dir), _menu(spark, data_dir),
                            line_columns=["order_id", "item_id"], menu_columns=["category"])


def order_category_mix(spark: SparkSession, data_dir: str, order_id: int = 440) -> DataFrame:
    return plan.order_category_mix(_mix_lines(spark, data_dir), order_id)


def orders_category_mix(spark: SparkSession, data_dir: str,
                        order_ids: Sequence[int] = plan.DEFAULT_DRILLDOWN_ORDERS) -> DataFrame:
    return plan.orders_category_mix(_mix_lines(spark, data_dir), order_ids)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.category_revenue_share(_counts(spark, data_dir, menu_columns=["category", "price"]))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = plan.order_lines(_details(spark, data_dir), _menu(spark, data_dir),
                             line_columns=["order_date", "item_id"], menu_columns=["price"])
    return plan.daily_revenue_running_total(lines)


def hourly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _counts(spark, data_dir, keys=[F.col("order_date"), plan.order_hour()],
                      line_columns=["order_date", "order_time"], menu_columns=["category"],
                      dealt_by=["order_date", "item_id"])
    return plan.hourly_category_demand(counted)


def approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.approx_distinct_orders_per_day(_details(spark, data_dir))


def approx_order_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = plan.order_lines(_details(spark, data_dir), _menu(spark, data_dir),
                             line_columns=["order_id", "order_date", "item_id"], menu_columns=["price"],
                            dealt_by="order_id")
    return plan.approx_order_spend_quantiles(lines)


def restaurant_top_orders_drilldown(spark: SparkSession, data_dir: str, k: int = 5,
                                    out_dir: str | None = None) -> DataFrame:
    """Whole restaurant job: store the enriched lines, rank orders by spend, break the top down.

    The enriched lines are written once and both reports read them back, so the join to the menu
    runs once and the stored table cuts the lineage of the later steps. The top-order ids reach
    the breakdown as a semi-join, never through the driver.
    """
    lines = save_table(_lines(spark, data_dir), "order_lines", out_dir)
    top = save_table(plan.top_orders_by_spend(lines, k), "top_orders_by_spend", out_dir)
    mix = plan.orders_category_mix(lines, top)
    stored = save_table(mix, "top_orders_category_mix", out_dir)
    return stored.orderBy("order_id", "category")


def _run_stream(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    out = out_dir or run_dir(spark, "order-stream")
    run_order_stream(spark, table_path(data_dir, "order_details"), out, table_path(data_dir, "menu_items"))
    return out


def order_lines_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``order_details`` as a stream into the clean lines table and return that table.

    With ``out_dir`` the stream goes on where the last run there stopped: it reads only files that
    arrived since, and the table never holds a line twice. Otherwise it starts anew.
    """
    return read_lines(spark, _run_stream(spark, data_dir, out_dir))


def daily_order_stream_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the order stream, as ``order_lines_stream_ingest`` does, and return its daily summary."""
    return read_summary(spark, _run_stream(spark, data_dir, out_dir))


def daily_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    counted = _counts(spark, data_dir, keys=[F.col("order_date")], line_columns=["order_date"],
                      menu_columns=["category"], dealt_by=["order_date", "item_id"])
    return forecast.daily_demand_forecast(counted, horizon)
