"""Goods sales reports over ``lineitem``, ``orders``, ``part``, ``customer`` and ``nation``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewell.plans import goods as plan
from tidewell.sources.sinks import save_table
from tidewell.sources.tables import read_table


def goods_top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Best-selling products of each product line and year, for range planning."""
    return plan.goods_top_products(*(read_table(spark, data_dir, t) for t in ("lineitem", "orders", "part")), k)


def goods_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales, share and growth of every market, for the management of a maker selling abroad."""
    return plan.goods_market_report(*(read_table(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation")))


def goods_customer_reach(spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 3, 12), out_dir: str | None = None) -> DataFrame:
    """How many different customers each market reached over spans of months.

    Stores the monthly summary, from which ``plans.goods.reach_of_spans`` answers other spans later.
    """
    monthly = plan.monthly_reach(*(read_table(spark, data_dir, t) for t in ("orders", "customer", "nation")))
    return plan.reach_of_spans(save_table(monthly, "monthly_reach", out_dir), spans)


def supplier_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers of each product line that no other beats on price, speed and returns at once, to choose from."""
    return plan.supplier_choices(*(read_table(spark, data_dir, t) for t in ("lineitem", "orders", "part")))


def goods_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers won in each year, how many keep buying in later years, and how much."""
    return plan.goods_customer_cohorts(*(read_table(spark, data_dir, t) for t in ("lineitem", "orders")))
