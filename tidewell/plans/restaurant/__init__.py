"""Restaurant orders: menu summaries, order summaries and spend drill-downs.

Inputs are ``menu_items`` (one row per dish) and ``order_details`` (one row per ordered dish,
where a line may be delivered more than once as an exact copy). Every report that counts or sums
lines first reduces the lines to one row per ``order_details_id``.

Scale notes. The menu is small next to the order lines, so the left join of lines to the menu is
left to Spark's size-checked join selection: the menu is broadcast while its scanned size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the real size at run time); above it
the join falls back to a sort-merge join, where AQE's skew handling splits the best-selling dish,
which alone sits on about a tenth of all lines. All per-order and per-day aggregates are
algebraic, so their map-side partial aggregation absorbs hot keys before any shuffle. Reports
that only count lines or sum prices per dish attribute first count the lines per item id (and
day or hour), then join those counts to the menu: the join and the grouping by dish name see one
row per item id and key instead of one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import folded_equals
from tidewell.operators.cooccurrence import pair_cooccurrence
from tidewell.operators.itemsets import closed_sets
from tidewell.operators.reports import folded_group, running_total, top_k

LINE_COLUMNS = ("order_details_id", "order_id", "order_date", "order_time", "item_id")
MENU_COLUMNS = ("menu_item_id", "item_name", "category", "price")
# Lines that one task keeps in memory to find repeated ones.
LINES_PER_TASK = 1_000_000
# Order ids the original analysis drilled into, used as the default drill-down list.
DEFAULT_DRILLDOWN_ORDERS = (440, 2075, 1957, 330, 2675)


def unique_lines(order_details: DataFrame, columns: Sequence[str] = LINE_COLUMNS[1:],
                 dealt_by: str | Sequence[str] = "order_details_id") -> DataFrame:
    """One row per ``order_details_id`` with the requested columns.

    Repeated deliveries are exact copies, so a key-only ``distinct`` over the id and the needed
    columns removes them with a plain hash aggregate and reads only those columns. Many lines are
    first dealt to as many tasks as they need, so that a task's memory doesn't grow with the table.
    ``dealt_by`` names one or more of the columns; a later grouping by them needs no further shuffle.
    """
    cols = ["order_details_id"] + [c for c in columns if c != "order_details_id"]
    lines = order_details.select(*cols)
    tasks = -(-order_details.count() // LINES_PER_TASK)
    if tasks > 1:
        lines = lines.repartition(max(tasks, int(order_details.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
                                  *([dealt_by] if isinstance(dealt_by, str) else dealt_by))
    return lines.distinct()


def order_lines(order_details: DataFrame, menu_items: DataFrame,
                line_columns: Sequence[str] = LINE_COLUMNS[1:],
                menu_columns: Sequence[str] = MENU_COLUMNS, dealt_by: str = "order_details_id") -> DataFrame:
    """Every distinct order line with its dish's menu row; unmatched lines keep NULL menu columns."""
    lines = unique_lines(order_details, line_columns, dealt_by)
    menu = menu_items.select(*dict.fromkeys(["menu_item_id", *menu_columns]))
    joined = lines.join(menu, lines["item_id"] == menu["menu_item_id"], "left")
    return joined.select(*lines.columns, *[menu[c] for c in menu_columns])


# Menu summaries

def menu_listing(menu_items: DataFrame) -> DataFrame:
    return menu_items.select(*MENU_COLUMNS)


def menu_item_count(menu_items: DataFrame) -> DataFrame:
    return menu_items.agg(F.count(F.lit(1)).alias("n"))


def menu_price_range(menu_items: DataFrame) -> DataFrame:
    return menu_items.agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))


def category_item_count(menu_items: DataFrame, category: str = "Italian") -> DataFrame:
    return menu_items.where(folded_equals("category", category)).agg(F.count(F.lit(1)).alias("n"))


def category_price_range(menu_items: DataFrame, category: str = "Italian") -> DataFrame:
    return menu_price_range(menu_items.where(folded_equals("category", category)))


def items_per_category(menu_items: DataFrame) -> DataFrame:
    return folded_group(menu_items, ["category"], [F.count(F.lit(1)).alias("n")])


def avg_price_per_category(menu_items: DataFrame) -> DataFrame:
    """Exact decimal mean per category (Spark's decimal ``avg`` rounds half up to six places)."""
    return folded_group(menu_items, ["category"], [F.avg("price").alias("avg_price")])


# Order summaries

def order_listing(order_details: DataFrame) -> DataFrame:
    return unique_lines(order_details)


def order_date_range(order_details: DataFrame) -> DataFrame:
    return order_details.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))


def order_count(order_details: DataFrame) -> DataFrame:
    return order_details.agg(F.count_distinct("order_id").alias("n"))


def ordered_item_count(order_details: DataFrame) -> DataFrame:
    return unique_lines(order_details, ["item_id"]).agg(F.count("item_id").alias("n"))


def items_per_order(order_details: DataFrame) -> DataFrame:
    per_order = (unique_lines(order_details, ["order_id", "item_id"])
                 .groupBy("order_id").agg(F.count("item_id").alias("item_count")))
    return per_order.select("item_count", "order_id").orderBy(F.desc("item_count"), "order_id")


def large_order_count(order_details: DataFrame, threshold: int = 12) -> DataFrame:
    per_order = (unique_lines(order_details, ["order_id", "item_id"])
                 .groupBy("order_id").agg(F.count("item_id").alias("item_count")))
    return per_order.where(F.col("item_count") > threshold).agg(F.count(F.lit(1)).alias("n"))


# Reports over the enriched lines

def item_line_counts(order_details: DataFrame, menu_items: DataFrame, keys: Sequence[Column] = (),
                     line_columns: Sequence[str] = (), menu_columns: Sequence[str] = ("item_name", "category"),
                     dealt_by: str | Sequence[str] = "order_details_id") -> DataFrame:
    """Distinct lines counted per item id and ``keys``, with the dish's menu columns attached.

    ``keys`` are expressions over ``line_columns``. The count (``line_count``) is taken before the
    join to the menu. Every line of an item id matches the same menu row (menu ids are unique), so
    summing ``line_count`` or ``price * line_count`` afterwards gives exactly what counting or
    summing the joined lines gives. Lines with a NULL or unknown item id keep NULL menu columns.

    With many dishes and keys there are nearly as many counts as lines. If ``dealt_by`` holds only
    columns that are keys themselves or the item id, the tasks that find repeated lines count them,
    too. The join then keeps only the menu in memory and sorts nothing.
    """
    lines = unique_lines(order_details, [*line_columns, "item_id"], dealt_by)
    counted = lines.groupBy(*keys, "item_id").agg(F.count(F.lit(1)).alias("line_count"))
    menu = menu_items.select(*dict.fromkeys(["menu_item_id", *menu_columns]))
    joined = counted.join(menu.hint("shuffle_hash"), counted["item_id"] == menu["menu_item_id"], "left")
    return joined.select(*[counted[c] for c in counted.columns], *[menu[c] for c in menu_columns])


def _line_price_sum(counted: DataFrame) -> Column:
    """Sum of the prices of the counted lines, typed as a plain ``sum(price)`` over lines is."""
    result_type = counted.select(F.sum("price")).schema[0].dataType
    return F.sum(F.col("price") * F.col("line_count")).cast(result_type)


def item_popularity(counted: DataFrame) -> DataFrame:
    """Purchases per dish name and category; lines with no menu match form the NULL group.

    ``counted`` is :func:`item_line_counts` output.
    """
    return folded_group(counted, ["item_name", "category"], [F.sum("line_count").alias("num_purchases")])


def most_and_least_ordered_items(popularity: DataFrame) -> DataFrame:
    """Every dish tied for the most purchases and every dish tied for the fewest.

    The extremes are a one-row global aggregate, read back as one scalar subquery, so no row moves
    to a single task.
    """
    dishes = popularity.where(F.col("item_name").isNotNull())
    extremes = dishes.agg(F.struct(F.max("num_purchases").alias("hi"), F.min("num_purchases").alias("lo"))).scalar()
    hi, lo = extremes["hi"], extremes["lo"]
    cols = ["item_name", "category", "num_purchases"]
    most = dishes.where(F.col("num_purchases") == hi).select(F.lit("most").alias("which"), *cols)
    least = dishes.where(F.col("num_purchases") == lo).select(F.lit("least").alias("which"), *cols)
    return most.unionByName(least)


def order_spend(lines: DataFrame) -> DataFrame:
    """Total price per order; NULL when no line of the order has a price."""
    return lines.groupBy("order_id").agg(F.sum("price").alias("total_spend"))


def top_orders_by_spend(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` orders with the largest spend; NULL spend ranks last, ties by smaller order id."""
    return top_k(order_spend(lines), [F.desc_nulls_last("total_spend"), F.asc("order_id")], k)


def order_category_mix(lines: DataFrame, order_id: int = 440) -> DataFrame:
    """Items per category in one order. The order filter is pushed below the join into the scan."""
    one = lines.where(F.col("order_id") == order_id)
    return folded_group(one, ["category"], [F.count("item_id").alias("item_count")])


def orders_category_mix(lines: DataFrame, order_ids: Sequence[int] | DataFrame = DEFAULT_DRILLDOWN_ORDERS) -> DataFrame:
    """Items per category for several orders, by order id.

    ``order_ids`` is a list of ids or a DataFrame with an ``order_id`` column (for example a spend
    ranking); a DataFrame is applied as a semi-join, so ids never pass through the driver.
    """
    if isinstance(order_ids, DataFrame):
        chosen = lines.join(order_ids.select("order_id"), on="order_id", how="left_semi")
    else:
        chosen = lines.where(F.col("order_id").isin(list(order_ids)))
    mix = folded_group(chosen, ["category"], [F.count("item_id").alias("item_count")], plain=["order_id"])
    return mix.select("order_id", "category", "item_count").orderBy("order_id", F.asc_nulls_first("category"))


def category_revenue_share(counted: DataFrame) -> DataFrame:
    """Priced lines and revenue per category, with the category's share of all revenue (null if there is none).

    ``counted`` is :func:`item_line_counts` output with ``price`` and ``category``.
    """
    priced = counted.where(F.col("price").isNotNull())
    revenue = _line_price_sum(priced)
    per_category = folded_group(priced, ["category"], [F.sum("line_count").alias("lines"),
                                                       revenue.alias("revenue")])
    total = priced.agg(revenue.alias("total")).scalar()
    return per_category.withColumn("share", (F.try_divide("revenue", total)).cast("double"))


def daily_revenue_running_total(lines: DataFrame) -> DataFrame:
    """Revenue per order date and its running total.

    The menu join is a map-side broadcast and the daily sum a hash aggregate with map-side partial
    sums, so counting lines per item first would only add a shuffle here.
    """
    daily = (lines.groupBy("order_date")
             .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    return running_total(daily, "order_date", "revenue", "running_revenue", F.year("order_date"))


def order_hour(order_time: str = "order_time") -> Column:
    """Hour of an ``HH:MM:SS`` order time, NULL when it is not a number."""
    return F.substring_index(order_time, ":", 1).try_cast("int").alias("order_hour")


def hourly_category_demand(counted: DataFrame) -> DataFrame:
    """Named lines per order date, hour and category; ``counted`` is keyed by date and hour.

    Choosing the smallest spelling sorts its input, so lines are first summed per exact spelling.
    """
    named = counted.where(F.col("item_id").isNotNull())
    spelled = named.groupBy("order_date", "order_hour", "category").agg(F.sum("line_count").alias("line_count"))
    out = folded_group(spelled, ["category"], [F.sum("line_count").alias("items")],
                       plain=["order_date", "order_hour"])
    return out.select("order_date", "order_hour", "category", "items")


def approx_distinct_orders_per_day(order_details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per day (repeated lines cannot inflate it)."""
    return order_details.groupBy("order_date").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"))


def approx_order_spend_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order spend per month of the order."""
    spend = (lines.groupBy("order_id")
             .agg(F.sum("price").alias("total_spend"), F.min("order_date").alias("order_date"))
             .where(F.col("total_spend").isNotNull()))
    q = F.percentile_approx("total_spend", [0.5, 0.9], accuracy)
    monthly = spend.groupBy(F.trunc("order_date", "month").alias("month")).agg(q.alias("q"))
    return monthly.select("month", F.col("q")[0].alias("median_spend"), F.col("q")[1].alias("p90_spend"))


def item_pair_affinity(order_details: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of dishes (item_a < item_b) found together in at least ``min_orders`` distinct orders.

    A dish twice in one order counts once; lines without a dish are left out. Orders
    with few dishes list their pairs. For larger ones the order-by-dish incidence is multiplied by
    itself in blocks, so no pair list is ever built for a very large order.
    """
    return (pair_cooccurrence(order_details.select("order_id", "item_id"), "order_id", "item_id", min_orders)
            .select("item_a", "item_b", F.col("together").alias("orders_together")))


def dish_bundles(order_details: DataFrame, min_orders: int = 10) -> DataFrame:
    """Sets of three or more dishes that at least ``min_orders`` orders hold together.

    A set is left out if a further dish can be added to it without losing an order. A dish counts
    once per order, and lines without a dish are left out.
    """
    sets = closed_sets(order_details.select("order_id", "item_id"), "order_id", "item_id", min_orders)
    return sets.select(F.array_join(F.col("members").cast("array<string>"), ",").alias("dishes"),
                       F.size("members").alias("size"), F.col("together").alias("orders_together"))
