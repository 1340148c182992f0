"""Event sessions: any order of arrival, repeated deliveries and restarts give the sessions of the finished table."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewell.jobs.events import event_sessions_stream
from tidewell.streaming import sessions
from tidewell.streaming.sessions import SESSIONS_SQL, read_sessions, start_session_stream


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(event_sessions_stream(spark, data_dir), data_dir, SESSIONS_SQL) > 0


def test_any_order_and_restarts(spark, odd, scratch, monkeypatch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    os.makedirs(source)
    events = pq.read_table(f"{odd}/events.parquet")
    order = random.Random(5).sample(range(len(events)), len(events))

    def arrive(name, rows):
        pq.write_table(events.take(pa.array(rows)), f"{source}/{name}.parquet")

    arrive("a", order[:4000])
    start_session_stream(spark, source, out).awaitTermination()
    arrive("b", order[3000:7000])  # a thousand events come again

    with monkeypatch.context() as broken:  # the job stops after writing, before its commit
        def stop(*_):
            raise RuntimeError("stopped")

        broken.setattr(sessions, "commit", stop)
        with pytest.raises(StreamingQueryException):
            start_session_stream(spark, source, out).awaitTermination()
    arrive("c", order[7000:])
    start_session_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
    found = read_sessions(spark, out)
    assert assert_same(found, odd, SESSIONS_SQL) > 0
    distinct = spark.read.parquet(f"{odd}/events.parquet").where("ts IS NOT NULL AND user_id IS NOT NULL").distinct().count()
    assert found.agg(F.sum("events")).first()[0] == distinct
