"""Daily dish demand per cuisine: history, a seasonal forecast and its backtest.

Demand is the number of order lines naming a dish, per cuisine and day. Days without any line of
a cuisine count as zero: every cuisine gets a calendar from its first day to the last day of all
data, generated per cuisine row (no cross join), and left-joined to the observed counts.

The forecast for a future day is the mean demand of the same weekday over the last ``weeks``
weeks of history: restaurant demand is dominated by the weekly cycle, and the mean over several
weeks smooths single unusual days. Weeks before a cuisine's first day don't count, and a weekday
without any history takes the cuisine's mean over all days. Every step is an equi-join or an aggregate over
(cuisine, day) rows, so the cost grows with cuisines times days, not with the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.reports import folded_group
from tidewell.session import stored


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (the cuisine of unmatched lines is NULL)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def daily_demand(lines: DataFrame) -> DataFrame:
    """``(category, order_date, items)`` with zero-filled days since each cuisine's first one.

    ``lines`` has one row per order line, or counts of equal lines in ``line_count``.
    """
    named = lines.where(F.col("item_id").isNotNull())
    items = F.sum("line_count") if "line_count" in lines.columns else F.count(F.lit(1))
    # Choosing the smallest spelling sorts its input, so lines are first counted per exact spelling.
    spelled = named.groupBy("order_date", "category").agg(items.alias("items"))
    # The calendar, its last day and the forecast all read these few rows.
    observed = stored(folded_group(spelled, ["category"], [F.sum("items").alias("items")], plain=["order_date"]), "daily-demand")
    spans = observed.groupBy("category").agg(F.min("order_date").alias("first"))
    spans = spans.withColumn("last", observed.agg(F.max("order_date").alias("last")).scalar())
    calendar = spans.select("category", F.explode(F.sequence("first", "last")).alias("order_date"))
    return (_join(calendar, observed, ["category", "order_date"], "left")
            .select("category", "order_date", F.coalesce("items", F.lit(0)).cast("bigint").alias("items")))


def seasonal_forecast(history: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast the ``horizon`` days after each cuisine's history; ``weeks_used`` days were averaged."""
    ends = history.groupBy("category").agg(F.max("order_date").alias("last"), F.avg("items").alias("usual"))
    future = ends.select("category", "last", "usual", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    future = future.withColumn("forecast_date", F.date_add("last", F.col("ahead")))
    past = F.transform(F.sequence(F.lit(1), F.lit(weeks + (horizon - 1) // 7)), lambda k: F.date_sub("forecast_date", k * 7))
    seen = F.slice(F.filter(past, lambda day: day <= F.col("last")), 1, weeks)
    lags = future.select("category", "forecast_date", "usual", F.explode(seen).alias("order_date"))
    joined = _join(lags, history, ["category", "order_date"], "left")
    return (joined.groupBy("category", "forecast_date")
            .agg(F.coalesce(F.avg("items"), F.first("usual")).alias("forecast_items"),
                 F.count("items").alias("weeks_used")))


def daily_demand_forecast(lines: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast of dishes ordered per cuisine for the ``horizon`` days after the history ends."""
    return seasonal_forecast(daily_demand(lines), horizon, weeks).select(
        "category", "forecast_date", F.round("forecast_items", 3).alias("forecast_items"), "weeks_used")


def demand_forecast_backtest(lines: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Mean absolute error of the seasonal forecast and of repeating the last day, on held-out days.

    The last ``horizon`` days of every cuisine are held out; both forecasts see only earlier days.
    """
    history = daily_demand(lines)
    ends = history.groupBy("category").agg(F.date_sub(F.max("order_date"), horizon).alias("cut"))
    seen = _join(history, ends, ["category"]).where(F.col("order_date") <= F.col("cut"))
    held = _join(history, ends, ["category"]).where(F.col("order_date") > F.col("cut"))
    forecast = seasonal_forecast(seen.drop("cut"), horizon, weeks)
    last_value = (seen.where(F.col("order_date") == F.col("cut"))
                  .select("category", F.col("items").alias("naive")))
    scored = _join(_join(held, forecast.withColumnRenamed("forecast_date", "order_date"), ["category", "order_date"]),
                   last_value, ["category"])
    return scored.agg(F.count(F.lit(1)).alias("held_out_days"),
                      F.avg(F.abs(F.col("items") - F.col("forecast_items"))).alias("seasonal_mae"),
                      F.avg(F.abs(F.col("items") - F.col("naive"))).alias("last_day_mae"))
