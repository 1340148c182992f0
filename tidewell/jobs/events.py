"""Reports on visitors' ``events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.session import run_dir
from tidewell.sources.tables import table_path
from tidewell.streaming.sessions import read_sessions, start_session_stream


def event_sessions_stream(spark: SparkSession, data_dir: str, idle_minutes: int = 30, out_dir: str | None = None) -> DataFrame:
    """Read ``events`` as a stream and return every visitor's sessions: how long people stay, and whether they buy.

    With ``out_dir`` the stream goes on where the last run there stopped. Otherwise it starts anew.
    """
    out = out_dir or run_dir(spark, "event-sessions")
    start_session_stream(spark, table_path(data_dir, "events"), out, idle_minutes).awaitTermination()
    return read_sessions(spark, out, idle_minutes)
