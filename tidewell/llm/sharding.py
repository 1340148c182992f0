"""Deals documents into contiguous shards of equal byte size.

Documents are put into one global order, spread over range partitions. The total size of every
partition gives the number of bytes before it, and a running sum inside the partition gives the
place of every document in the whole corpus. Cutting this line of bytes at equal distances gives
shards that are contiguous in the order and differ by about one document in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import stored


def byte_balanced_shards(documents: DataFrame, size: Column, order_by: Sequence[str], shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` to every document.

    ``slot`` is the place of a document in its shard, without gaps from 0. ``size`` must be
    positive. ``order_by`` columns decide the order; rows equal in all of them stand next to each
    other in any order. A document belongs to the shard that holds its middle byte. Select only
    the columns the result needs: they all travel with the sort. Input columns named ``size``,
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.

    The order is written to the shared folder once, because a range partitioning
    computed a second time may cut elsewhere.
    """
    placed = stored(documents.drop("shard", "slot").withColumn("size", size.cast("bigint"))
                    .repartitionByRange(*order_by).withColumn("__part", F.spark_partition_id()), "document-order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(F.col("__part").alias("part"))
             .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
             .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("bytes").over(Window.partitionBy()).alias("bytes_total")))
    inside = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.select("*", F.sum("size").over(inside).alias("__bytes"), F.count(F.lit(1)).over(inside).alias("__rows"))
    # Twice the middle byte stays an integer; the last byte of all falls just below the last cut.
    twice_middle = 2 * (F.col("bytes_before") + F.col("__bytes")) - F.col("size")
    cut = running.join(parts, running["__part"] == parts["part"]).select(
        *documents.drop("size", "shard", "slot").columns, "size",
        F.floor(twice_middle / (2 * F.col("bytes_total")) * shards).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("__rows") - 1).alias("__row"))
    firsts = cut.groupBy(F.col("shard").alias("__shard")).agg(F.min("__row").alias("__first"))
    return (cut.join(firsts, cut["shard"] == firsts["__shard"])
            .withColumn("slot", F.col("__row") - F.col("__first")).drop("__row", "__shard", "__first"))
