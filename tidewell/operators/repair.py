"""Finding and mending the differences between a table and a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """What must change to make ``copy`` equal to ``source``: one row per key that differs.

    ``action`` is ``insert`` for a key only in the source, ``delete`` for one only in the copy, and
    ``update`` if another column differs, named in ``changed_columns``. Values compare exactly, and
    two nulls are equal. Rows with equal keys must be exact copies; they count once. Each side is
    shuffled once, on the key, for both its dedup and the join.
    """
    columns = [c for c in source.columns if c != key]
    pairs = (source.dropDuplicates([key]).withColumn("__in_source", F.lit(True)).alias("s")
             .join(copy.dropDuplicates([key]).withColumn("__in_copy", F.lit(True)).alias("c"), key, "full_outer"))
    differs = [F.when(~F.col(f"s.`{c}`").eqNullSafe(F.col(f"c.`{c}`")), F.lit(c)) for c in columns]
    action = (F.when(F.col("__in_copy").isNull(), "insert").when(F.col("__in_source").isNull(), "delete")
              .when(F.col("changed") != "", "update"))
    return (pairs.withColumn("changed", F.concat_ws(",", *differs)).withColumn("action", action)
            .where(F.col("action").isNotNull())
            .select(key, "action", F.when(F.col("action") == "update", F.col("changed")).alias("changed_columns")))


def repaired_copy(source: DataFrame, copy: DataFrame, differences: DataFrame, key: str) -> DataFrame:
    """``copy`` with its ``differences`` applied: unchanged rows as they are, the others from ``source``."""
    kept = copy.dropDuplicates([key]).join(differences, key, "left_anti")
    wanted = source.dropDuplicates([key]).join(differences.where(F.col("action") != "delete"), key, "left_semi")
    return wanted.unionByName(kept.select(*[F.col(c).cast(source.schema[c].dataType) for c in source.columns]))
