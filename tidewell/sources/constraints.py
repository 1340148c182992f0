"""Declared-table rules checked before a write: a unique non-null key and maximum text widths.

Parquet has no key or width constraints, so the rules are checked as one distributed job and
reported as counts, and the rows are stored either way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constraint_violations(df: DataFrame, key: str, widths: Mapping[str, int]) -> DataFrame:
    """``(rule, column_name, n)`` for every broken rule with ``n > 0``.

    - ``key_null``: rows whose key is NULL.
    - ``key_repeat``: rows whose non-null key occurs on more than one row (every such row counts).
    - ``width``: values longer, in characters, than the column's declared width.
    """
    width_counts = df.agg(
        F.count_if(F.col(key).isNull()).alias("__key_null"),
        *[F.count_if(F.length(F.col(c)) > w).alias(c) for c, w in widths.items()])
    names = list(widths)
    pairs = ", ".join([f"'key_null', '{key}', `__key_null`"] + [f"'width', '{c}', `{c}`" for c in names])
    stacked = width_counts.selectExpr(f"stack({len(names) + 1}, {pairs}) AS (rule, column_name, n)")
    repeats = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
               .where(F.col("__n") > 1)
               .agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n"))
               .select(F.lit("key_repeat").alias("rule"), F.lit(key).alias("column_name"), "n"))
    return stacked.unionByName(repeats).select("rule", "column_name", F.col("n").cast("bigint")).where(F.col("n") > 0)
