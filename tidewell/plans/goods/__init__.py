"""Goods sales: reports for a maker that sells products of many lines.

A sale is a row of ``lineitem``; its day is that of its order, and its product a row of ``part``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # logarithm of the number of counters


def or_zero(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def net_sales() -> Column:
    """Price less discount of a sale; a null price makes it 0, a null discount takes nothing off."""
    return or_zero("l_extendedprice") * (1 - or_zero("l_discount"))


def goods_top_products(lineitem: DataFrame, orders: DataFrame, part: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each product line and year, by units sold.

    Sales without a known product, order or order date are left out; a null quantity counts as 0.
    Equal units are ranked by the smaller product key. Units are summed per product and year
    before the products are joined, so that join handles no single sales, and the ranking cuts
    each line to ``k`` rows per task before its shuffle.
    """
    dated = orders.where(F.col("o_orderdate").isNotNull()).select(
        F.col("o_orderkey").alias("l_orderkey"), F.year("o_orderdate").alias("sales_year"))
    sold = (lineitem.select("l_orderkey", "l_partkey", "l_quantity").join(dated, "l_orderkey")
            .groupBy(F.col("l_partkey").alias("p_partkey"), "sales_year")
            .agg(F.sum(F.coalesce(F.col("l_quantity").cast("double"), F.lit(0.0))).alias("units")))
    products = part.select("p_partkey", F.col("p_type").alias("line"), F.col("p_name").alias("product_name"))
    best = Window.partitionBy("line", "sales_year").orderBy(F.desc("units"), "p_partkey")
    return (sold.join(products, "p_partkey").withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= k)
            .select("line", "sales_year", "position", "p_partkey", "product_name", "units"))


def goods_market_report(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Yearly sales of every market (the customer's nation), with share and growth.

    ``share`` is the market's part of the year's sales, and ``growth`` the change against the year
    before. Either is null if its divisor is missing or 0. Sales whose market or year is unknown
    count under null, so units always add up to those of all sales. A null price or quantity
    counts as 0, and so does a null discount.

    Sales are summed per order before they meet the orders, and per customer and year before they
    meet the customers, so no join handles single sales, and a busy customer is a few rows.
    """
    sums = [F.sum("net_sales").alias("net_sales"), F.sum("units").alias("units")]
    per_order = (lineitem.select(F.col("l_orderkey").alias("o_orderkey"), or_zero("l_quantity").alias("units"),
                                 net_sales().alias("net_sales"))
                 .groupBy("o_orderkey").agg(*sums))
    dated = orders.select("o_orderkey", F.col("o_custkey").alias("c_custkey"), F.year("o_orderdate").alias("sales_year"))
    per_customer = per_order.join(dated, "o_orderkey", "left").groupBy("c_custkey", "sales_year").agg(*sums)
    per_market = (per_customer.join(customer.select("c_custkey", F.col("c_nationkey").alias("n_nationkey")), "c_custkey", "left")
                  .join(nation.select("n_nationkey", F.col("n_name").alias("market")), "n_nationkey", "left")
                  .groupBy("market", "sales_year").agg(*sums))
    by_year = Window.partitionBy("market").orderBy("sales_year")
    before = F.when(F.lag("sales_year").over(by_year) == F.col("sales_year") - 1, F.lag("net_sales").over(by_year))
    return per_market.select(
        "market", "sales_year", "net_sales", "units",
        F.try_divide("net_sales", F.sum("net_sales").over(Window.partitionBy("sales_year"))).alias("share"),
        (F.try_divide(F.col("net_sales"), before) - 1).alias("growth"))


def goods_customer_cohorts(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """How many of the customers won in one year order again in each later year, and for how much.

    A customer belongs to the year of its first order. ``retention`` is the share of that year's new
    customers who order in ``sales_year``. Orders without a customer or date are left out, and an
    order without sales counts as an order with 0 sales.

    Sales are summed per order, then per customer and year. From there on, a busy customer is only
    one row a year.
    """
    amounts = (lineitem.select(F.col("l_orderkey").alias("o_orderkey"), net_sales().alias("net_sales"))
               .groupBy("o_orderkey").agg(F.sum("net_sales").alias("net_sales")))
    yearly = (orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
              .select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("sales_year"))
              .join(amounts, "o_orderkey", "left").groupBy("o_custkey", "sales_year")
              .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("net_sales"), F.lit(0.0)).alias("net_sales")))
    first_year = F.min("sales_year").over(Window.partitionBy("o_custkey"))
    cohorts = (yearly.withColumn("cohort_year", first_year).groupBy("cohort_year", "sales_year")
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("net_sales").alias("net_sales")))
    # All customers of a cohort order in its first year.
    won = F.first("customers").over(Window.partitionBy("cohort_year").orderBy("sales_year"))
    return cohorts.select("cohort_year", "sales_year", "customers", (F.col("customers") / won).alias("retention"), "orders", "net_sales")


def monthly_reach(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """A sketch of the customers of every market and month: ``market``, ``month`` and ``sketch``.

    Sketches can be merged, so this small table answers how many different customers any span of
    months reached, without the orders. Orders without a customer or a date are left out, and
    those of an unknown market count under null.
    """
    buyers = (orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
              .select(F.col("o_custkey").alias("c_custkey"), F.trunc("o_orderdate", "month").alias("month")).distinct())
    return (buyers.join(customer.select("c_custkey", F.col("c_nationkey").alias("n_nationkey")), "c_custkey", "left")
            .join(nation.select("n_nationkey", F.col("n_name").alias("market")), "n_nationkey", "left")
            .groupBy("market", "month").agg(F.hll_sketch_agg(F.col("c_custkey").cast("bigint"), SKETCH_BITS).alias("sketch")))


def reach_of_spans(monthly: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Different customers of every market, and of all together, over spans of months.

    ``monthly`` holds the sketches of ``monthly_reach``. A span covers ``months`` months up to
    ``last_month``, which goes from the first to the last month with orders. Numbers are estimates
    with a standard error below one percent; small ones are exact.
    """
    final_month = monthly.agg(F.max("month")).first()[0]
    # A month counts for every span that ends in it or up to ``months - 1`` months later.
    covering = F.explode(F.array(*[F.struct(F.lit(n).alias("months"), F.lit(later).alias("later")) for n in spans for later in range(n)]))
    of_span = (monthly.select("market", "month", "sketch", covering.alias("span"))
               .withColumn("last_month", F.add_months("month", F.col("span.later")))
               .where(F.col("last_month") <= F.lit(final_month).cast("date")))
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    span = ["last_month", F.col("span.months").alias("months")]
    per_market = of_span.groupBy("market", *span).agg(merged).withColumn("all_markets", F.lit(False))
    together = of_span.groupBy(*span).agg(merged).withColumn("all_markets", F.lit(True)).withColumn("market", F.lit(None).cast("string"))
    return per_market.unionByName(together).select("all_markets", "market", "last_month", "months", "customers")


def supplier_choices(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Each product line's suppliers that no other beats on price, days to ship and returns at once.

    ``unit_price`` is all revenue by all units, ``days_to_ship`` the mean time from order to
    shipment, and ``return_share`` the share of returned sales; sales that lack a value don't count
    for it. Suppliers without one of the three are left out, and equal ones stay together. Sales are
    summed per supplier and line first. Then every line goes through the suppliers by price: one is
    beaten only by a supplier before it, so each task first drops those beaten among its own.
    """
    days = F.datediff("l_shipdate", "o_orderdate").cast("double")
    both = F.col("l_extendedprice").isNotNull() & F.col("l_quantity").isNotNull()
    price, units = (F.sum(F.when(both, F.col(c).cast("double"))) for c in ("l_extendedprice", "l_quantity"))
    dated = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate")
    products = part.where("p_partkey IS NOT NULL").select(F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("line"))
    rated = (lineitem.where("l_suppkey IS NOT NULL").join(dated, "l_orderkey", "left").join(products, "l_partkey")
             .groupBy("line", "l_suppkey").agg(
                 F.try_divide(price, units).alias("unit_price"), F.avg(days).alias("days_to_ship"),
                 F.avg((F.col("l_returnflag") == "R").cast("double")).alias("return_share"))
             .where("unit_price IS NOT NULL AND days_to_ship IS NOT NULL AND return_share IS NOT NULL"))
    return unbeaten(unbeaten(rated.withColumn("part", F.pmod(F.xxhash64("l_suppkey"), F.lit(64))), ["line", "part"]), ["line"]).drop("part")


def unbeaten(rated: DataFrame, within: Sequence[str]) -> DataFrame:
    """Rows that no other row of the same group beats in unit price, days to ship and return share."""
    def keep(group: pa.Table) -> pa.Table:
        values = np.column_stack([group[c].to_numpy() for c in ("unit_price", "days_to_ship", "return_share")])
        order = np.lexsort(values.T[::-1])
        best = np.empty((0, 3))
        kept = []
        for i in order:  # whoever beats a row comes before it
            row = values[i]
            if not ((best <= row).all(1) & (best < row).any(1)).any():
                kept.append(i)
                best = np.vstack([best, row])
        return group.take(pa.array(kept, pa.int64()))

    return rated.groupBy(*within).applyInArrow(keep, rated.schema)
