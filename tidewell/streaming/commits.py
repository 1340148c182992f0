"""Tables that a stream fills batch by batch, visible only once the whole batch is committed.

Every attempt at a batch writes to folders of its own. One row in the table of commits makes them
visible, so what a failed attempt leaves is never read, and a replayed batch is never counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

COMMIT_SCHEMA = T.StructType([T.StructField("attempt", T.StringType()), T.StructField("batch_id", T.LongType())])


def create_table(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> None:
    """Create a table filled by attempts; one that is there stays as it is."""
    fields = T.StructType([*schema.fields, COMMIT_SCHEMA["attempt"]])
    spark.createDataFrame([], fields).write.mode("append").partitionBy("attempt").parquet(os.path.join(out_dir, table))


def create_commits(spark: SparkSession, out_dir: str) -> None:
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(os.path.join(out_dir, "commits"))


def commits(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(out_dir, "commits"))


def is_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    return not commits(spark, out_dir).where(F.col("batch_id") == batch_id).isEmpty()


def commit(spark: SparkSession, out_dir: str, attempt: str, batch_id: int) -> None:
    (spark.createDataFrame([(attempt, batch_id)], COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").partitionBy("batch_id").parquet(os.path.join(out_dir, "commits")))


def committed(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of a table that committed attempts wrote."""
    rows = spark.read.schema(T.StructType([*schema.fields, COMMIT_SCHEMA["attempt"]])).parquet(os.path.join(out_dir, table))
    return rows.join(commits(spark, out_dir), "attempt", "left_semi").select(*schema.fieldNames())


def start_stream(spark: SparkSession, source_path: str, schema: T.StructType, sink, out_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Read Parquet files from ``source_path``, a folder or a single file, and hand each batch to ``sink``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams accept a single file only as a pattern; this one matches just the path itself.
    source = source_path.rstrip("/")
    writer = (reader.parquet(f"{source[:-1]}[{source[-1]}]").writeStream.foreachBatch(sink)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
