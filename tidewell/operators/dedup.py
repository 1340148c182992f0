"""Duplicate detection and removal.

``keep_first`` and ``surplus_rows`` split a table into the first row of every key and the rest,
under one deterministic ranking, so together they always partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import fold

KeySpec = str | Column
RANK_CHUNK = 10_000  # ranks of a repeated row that are held in one array


def key_columns(keys: Sequence[KeySpec], folded: bool) -> list[Column]:
    """Key expressions: text keys compare ignoring case and trailing spaces when ``folded``."""
    out = []
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        out.append(fold(c) if folded and isinstance(k, str) else c)
    return out


def full_order(df: DataFrame, order: Sequence[Column]) -> list[Column]:
    """The given ordering followed by every column, so equal-ranked rows are identical rows."""
    return list(order) + [F.col(c).asc_nulls_last() for c in df.columns]


def keep_first(df: DataFrame, keys: Sequence[KeySpec], order: Sequence[Column],
               folded: bool = True, rank_col: str | None = None, total_order: bool = False) -> DataFrame:
    """Keep the first row of every key under ``order``; NULL keys are equal to each other.

    Other columns break ties. Set ``total_order`` if rows equal in ``order`` are exact copies:
    then no other column is compared, and the scan reads only what the caller uses.

    Planned as ``row_number() = 1``, which Spark turns into a WindowGroupLimit that already cuts
    every key to one row per map partition before the shuffle, so a hot key costs no more than a
    cold one.
    """
    ranking = list(order) if total_order else full_order(df, order)
    w = Window.partitionBy(*key_columns(keys, folded)).orderBy(*ranking)
    ranked = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    if rank_col:
        return ranked.withColumnRenamed("__rn", rank_col)
    return ranked.drop("__rn")


def surplus_rows(df: DataFrame, keys: Sequence[KeySpec], order: Sequence[Column],
                 folded: bool = True, rank_col: str = "rn") -> DataFrame:
    """Every row after the first of its key, with its rank (2, 3, ...).

    Exact copies are first collapsed into one row with a multiplicity, so a key that is hot because
    it is delivered many times reaches the window as a single row; ranks are then expanded back.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    w = (Window.partitionBy(*key_columns(keys, folded)).orderBy(*full_order(df.select(*cols), order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = counted.withColumn("__last", F.sum("__copies").over(w))
    first_surplus = F.greatest(F.col("__last") - F.col("__copies") + 1, F.lit(2))
    ranged = ranged.where(F.col("__last") >= 2)
    chunk = F.explode(F.sequence(first_surplus, F.col("__last"), F.lit(RANK_CHUNK).cast("bigint")))
    ranks = F.sequence("__from", F.least(F.col("__from") + RANK_CHUNK - 1, "__last"))
    return (ranged.withColumn("__from", chunk)
            .withColumn(rank_col, F.explode(ranks))
            .select(*cols, F.col(rank_col).cast("int").alias(rank_col)))


def duplicate_keys(df: DataFrame, keys: Sequence[KeySpec], folded: bool = False,
                   count_col: str = "n") -> DataFrame:
    """Keys held by more than one row, with the number of rows."""
    return (df.groupBy(*key_columns(keys, folded)).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))
