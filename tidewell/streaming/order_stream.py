"""Order lines as a stream: exactly-once ingest into a clean lines table and a running daily summary.

Order lines arrive in files, some lines more than once (exact copies) and some days late. The job
reads them with Structured Streaming and handles each micro-batch in ``foreachBatch``:

1. Copies inside the batch are removed, and so are lines already stored. The stored table is the
   dedup state: no streaming state grows with the data, and a copy is recognised however late it
   arrives. Copies share their date, so only the days of the batch are read.
2. The new lines go to a folder of their own, in subfolders by month and files sorted by day. So
   whole months are skipped by name and other days by the files' statistics. Tasks take equal
   ranges of day and line id, which spreads a large day over several of them.
3. What these lines add to the daily summary (orders, lines, named items, spend) is stored likewise.
4. One row in the table of commits makes both visible.

Readers see only what a commit names. After a failure Spark replays the unfinished batch with the
same files: without its commit the batch is written again under a new name, and what the failed
attempt left is never read; with it there is nothing to do. So no line is lost or counted twice,
whenever the job stops, and no stored file is ever changed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewell.sources.tables import MENU_SCHEMA, ORDER_DETAILS_SCHEMA
from tidewell.streaming.commits import commit, committed, create_commits, create_table, is_committed, start_stream

STORED_LINE_SCHEMA = T.StructType([*ORDER_DETAILS_SCHEMA.fields, T.StructField("order_month", T.StringType())])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("items", T.LongType()),
    T.StructField("spend", T.DecimalType(20, 2)),
])


def _month_name(day: dt.date) -> str:
    return f"{day:%Y-%m}"


def read_lines(spark: SparkSession, out_dir: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """All order lines ingested so far, each once; with ``days``, only those days are read."""
    lines = committed(spark, out_dir, "lines", STORED_LINE_SCHEMA)
    if days is not None:
        lines = lines.where(F.col("order_month").isin(sorted({_month_name(d) for d in days})) & F.col("order_date").isin(days))
    return lines.select(*ORDER_DETAILS_SCHEMA.fieldNames())


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders, lines, named items and spend per day, over all lines ingested so far."""
    return committed(spark, out_dir, "daily", SUMMARY_SCHEMA).groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("lines").alias("lines"), F.sum("items").alias("items"),
        F.sum("spend").cast("decimal(20,2)").alias("spend"))


def summary_delta(fresh: DataFrame, known: DataFrame, menu: DataFrame) -> DataFrame:
    """Per order date, what new lines add: orders not among the ``known`` lines, lines, items, spend."""
    order = ["order_date", "order_id"]
    new_orders = (fresh.select(*order).distinct().join(known.select(*order), order, "left_anti")
                  .groupBy("order_date").agg(F.count(F.lit(1)).alias("orders")))
    priced = fresh.join(menu.select("menu_item_id", "price"), F.col("item_id") == F.col("menu_item_id"), "left")
    per_day = priced.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("item_id").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("spend"))
    return per_day.join(new_orders, "order_date", "left").select(
        "order_date", F.coalesce("orders", F.lit(0)).alias("orders"), "lines", "items", "spend")


class OrderLineSink:
    """The ``foreachBatch`` handler: store a batch's new lines and their summary, then commit both."""

    def __init__(self, out_dir: str, menu_path: str):
        self.out_dir = out_dir
        self.menu_path = menu_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, self.out_dir, batch_id):
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        lines_path, daily_path = (os.path.join(self.out_dir, t, f"attempt={attempt}") for t in ("lines", "daily"))

        # At most one value per calendar day, so the list stays short.
        days = [row.order_date for row in batch.select("order_date").distinct().collect()]
        known = read_lines(spark, self.out_dir, days)
        fresh = batch.select(*ORDER_DETAILS_SCHEMA.fieldNames()).distinct().join(
            known.select("order_date", "order_details_id"), ["order_date", "order_details_id"], "left_anti")
        (fresh.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
         .repartitionByRange("order_date", "order_details_id").sortWithinPartitions("order_month", "order_date")
         .write.partitionBy("order_month").parquet(lines_path))

        written = spark.read.schema(ORDER_DETAILS_SCHEMA).parquet(lines_path)
        menu = spark.read.schema(MENU_SCHEMA).parquet(self.menu_path)
        summary_delta(written, known, menu).write.parquet(daily_path)
        commit(spark, self.out_dir, attempt, batch_id)


def start_order_stream(spark: SparkSession, source_path: str, out_dir: str, menu_path: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_path``, a folder that receives files or a single file.

    ``available_now`` processes everything present and stops; otherwise the stream keeps running
    and picks up new files as they land. A stream started again with the same ``out_dir`` goes on
    where it stopped. It reads every file once, so new lines must come in new files.
    """
    create_table(spark, out_dir, "lines", STORED_LINE_SCHEMA)
    create_table(spark, out_dir, "daily", SUMMARY_SCHEMA)
    create_commits(spark, out_dir)
    return start_stream(spark, source_path, ORDER_DETAILS_SCHEMA, OrderLineSink(out_dir, menu_path), out_dir,
                        max_files_per_trigger, available_now)


def run_order_stream(spark: SparkSession, source_path: str, out_dir: str, menu_path: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file present at ``source_path`` and stop."""
    start_order_stream(spark, source_path, out_dir, menu_path, max_files_per_trigger).awaitTermination()
