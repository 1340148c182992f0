"""Visitors' sessions, followed while events stream in.

A session is a run of one user's events with less than a set idle time between neighbours. Events
may arrive in any order, twice, or very late, and all of them count, so no session is ever closed
for good. Each batch stores its new events and the pieces of sessions that they form. Pieces that
overlap, or lie less than the idle time apart, belong to one session; a late event is a piece that
extends a session or joins two. So sessions are read from the pieces, never from all events again.

New events are told from repeated ones by the stored events of the same days. The days' events of
one user are taken apart, so a user with very many events is spread over tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewell.streaming.commits import commit, committed, create_commits, create_table, is_committed, start_stream

PIECE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
    T.StructField("purchases", T.LongType()),
])


def merge_pieces(pieces: DataFrame, idle_minutes: int, *within: str) -> DataFrame:
    """Join pieces of a user's sessions that overlap or lie less than the idle time apart.

    With ``within``, only pieces that are equal in these columns meet.
    """
    keys = ["user_id", *within]
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = latest_end.isNull() | (F.col("session_start") >= latest_end + F.make_dt_interval(mins=F.lit(idle_minutes)))
    numbered = pieces.withColumn("starts", starts.cast("int")).withColumn(
        "session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).select(*PIECE_SCHEMA.fieldNames())


def pieces_of(events: DataFrame, idle_minutes: int) -> DataFrame:
    """Pieces of sessions that distinct events form within each day."""
    ts = F.col("ts").cast("timestamp_ntz")
    single = events.select(F.col("user_id").cast("bigint").alias("user_id"), ts.alias("session_start"), ts.alias("session_end"),
                           F.lit(1).cast("bigint").alias("events"),
                           F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("bigint").alias("purchases"),
                           ts.cast("date").alias("day"))
    return merge_pieces(single, idle_minutes, "day")


def read_sessions(spark: SparkSession, out_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Sessions over all events so far. ``idle_minutes`` must not be less than that of the stream."""
    return merge_pieces(committed(spark, out_dir, "pieces", PIECE_SCHEMA), idle_minutes)


class SessionSink:
    """The ``foreachBatch`` handler: store a batch's new events and their pieces, then commit both."""

    def __init__(self, out_dir: str, event_schema: T.StructType, idle_minutes: int):
        self.out_dir = out_dir
        self.event_schema = event_schema
        self.idle_minutes = idle_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, self.out_dir, batch_id):
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        events_path, pieces_path = (os.path.join(self.out_dir, t, f"attempt={attempt}") for t in ("events", "pieces"))
        usable = batch.where("ts IS NOT NULL AND user_id IS NOT NULL")
        # At most one value per calendar day, so the list stays short. Files hold ranges of time,
        # and their statistics rule out most of those from other days.
        first, last = usable.agg(F.min("ts"), F.max("ts")).first()
        known = committed(spark, self.out_dir, "events", self.event_schema).where(F.col("ts").between(F.lit(first), F.lit(last)))
        usable.subtract(known).repartitionByRange("ts", "event_id").sortWithinPartitions("ts").write.parquet(events_path)
        pieces_of(spark.read.schema(self.event_schema).parquet(events_path), self.idle_minutes).write.parquet(pieces_path)
        commit(spark, self.out_dir, attempt, batch_id)


def start_session_stream(spark: SparkSession, source_path: str, out_dir: str, idle_minutes: int = 30,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_path``, a folder that receives files of events or a single file.

    A stream started again with the same ``out_dir`` goes on where it stopped.
    """
    schema = spark.read.parquet(source_path).schema
    create_table(spark, out_dir, "events", schema)
    create_table(spark, out_dir, "pieces", PIECE_SCHEMA)
    create_commits(spark, out_dir)
    return start_stream(spark, source_path, schema, SessionSink(out_dir, schema, idle_minutes), out_dir, max_files_per_trigger, available_now)


# The same sessions from a finished table of events, at 30 idle minutes.
SESSIONS_SQL = """
WITH distinct_events AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM distinct_events WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""
