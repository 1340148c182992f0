"""Joins that move few rows: with hot keys, and with lists that most rows aren't on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000
BITMAP_BITS = 1 << 23


def attach(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join on ``key`` that never sends the rows of a hot key to one task.

    ``lookup`` has unique keys and says in ``count`` how many of the ``rows`` each key has; the
    result leaves that column out. A key is hot with more than one in ``HOT_KEYS`` of all rows, so
    there are fewer than ``HOT_KEYS`` of them, and their part of the lookup table is broadcast.
    Both tables are read twice, so they should be stored ones. ``lookup`` should be narrow.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_KEYS > total
    hot = F.broadcast(lookup.where(is_hot).drop(count))
    return rows.join(hot, key).unionByName(
        rows.join(hot, key, "left_anti").join(lookup.where(~is_hot).drop(count), key))


def may_be_among(rows: DataFrame, key: Column, ids: DataFrame, id_column: str) -> DataFrame:
    """Add ``may_be_listed``: false for rows whose ``key`` is surely not among the ``ids``.

    A join with a long list moves all rows. With this column, rows that can't match stay where they
    are, and only the others need the join. The ids become a bitmap of fixed size, a megabyte that
    is broadcast in words of 64 bits, whatever their number; the more ids, the more rows may match.
    """
    place = F.pmod(F.xxhash64(id_column), F.lit(BITMAP_BITS))
    bit = F.expr("shiftleft(1L, int(place % 64))").alias("bit")
    bitmap = (ids.select(place.alias("place")).select(F.shiftright("place", 6).alias("__word"), bit)
              .groupBy("__word").agg(F.bit_or("bit").alias("__bits")))
    own = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    is_set = F.bit_get("__bits", (own % 64).cast("int")) == 1
    return (rows.join(F.broadcast(bitmap), F.shiftright(own, 6) == F.col("__word"), "left")
            .withColumn("may_be_listed", F.coalesce(is_set, F.lit(False))).drop("__word", "__bits"))
