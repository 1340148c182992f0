"""Grouped reports: folded grouping with readable labels, ranking, top-k and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import fold


def folded_group(df: DataFrame, folded: Sequence[str], aggs: Sequence[Column],
                 plain: Sequence[Column | str] = ()) -> DataFrame:
    """Group on text columns compared ignoring case and trailing spaces, plus plain keys.

    Each folded column is labelled by its smallest original spelling in the group; NULL forms its
    own group. Output columns: the plain keys, the folded labels, then the aggregates.
    """
    keys = [fold(c).alias(f"__fk_{c}") for c in folded]
    plain_cols = [F.col(p) if isinstance(p, str) else p for p in plain]
    labels = [F.min(c).alias(c) for c in folded]
    grouped = df.groupBy(*plain_cols, *keys).agg(*labels, *aggs)
    return grouped.drop(*[f"__fk_{c}" for c in folded])


def int_mean(col: str) -> Column:
    """Mean of integers truncated toward zero (``sum div count``); NULL for an all-NULL group."""
    return F.expr(f"sum(`{col}`) div count(`{col}`)")


def top_per_group(df: DataFrame, group: Sequence[Column | str], order: Sequence[Column],
                  n: int = 1, rank_col: str = "rn") -> DataFrame:
    """The first ``n`` rows of every group under ``order`` (ties must be broken by ``order``).

    ``row_number() <= n`` is planned with a partial WindowGroupLimit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """``TOP k`` under a total order; planned as TakeOrderedAndProject (no global sort)."""
    return df.orderBy(*order).limit(k)


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  bucket: Column) -> DataFrame:
    """Add the running sum of ``value_col`` in ``order_col`` order, one row per ``order_col``.

    Computed as a two-level prefix sum so no task ever holds the whole series: a window inside
    each ``bucket`` (for example the year of a date), plus the total of all earlier buckets, which
    is a window over one row per bucket.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    inner = Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_bucket.withColumn("__local", F.sum(value_col).over(inner))
    totals = with_bucket.groupBy(b).agg(F.sum(value_col).alias("__bucket_total"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bucket_total").over(before),
                                                       F.lit(0).cast(totals.schema["__bucket_total"].dataType)))
    joined = local.join(offsets.select(b, "__offset"), on=b, how="inner")
    value_type = df.schema[value_col].dataType
    return (joined.withColumn(out_col, (F.col("__local") + F.col("__offset")).cast(value_type))
            .drop(b, "__local", "__offset"))
