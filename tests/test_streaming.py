"""Order-line stream: restarts, replayed batches and late copies give the same final tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewell.jobs import restaurant
from tidewell.plans import reference_sql
from tidewell.sources.tables import ORDER_DETAILS_SCHEMA
from tidewell.streaming.order_stream import OrderLineSink, read_lines, read_summary, run_order_stream


def _arrival_files(sf_dir: str, folder: str, parts: int) -> list[str]:
    """Split the order lines, in arrival (row) order, into ``parts`` files not yet visible."""
    table = pq.read_table(os.path.join(sf_dir, "order_details.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"staged-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _publish(path: str, source: str, stamp: float) -> None:
    target = os.path.join(source, os.path.basename(path).replace("staged", "part"))
    os.replace(path, target)
    os.utime(target, (stamp, stamp))


@pytest.fixture()
def stream_setup(spark, sf0001, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    staged = _arrival_files(sf0001, scratch, 4)
    out = os.path.join(scratch, "out")
    menu = os.path.join(sf0001, "menu_items.parquet")
    return source, staged, out, menu


def _check(spark, out, data_dir):
    lines = read_lines(spark, out)
    assert_same(lines, data_dir, reference_sql("restaurant", "order_lines_stream_ingest"))
    assert lines.count() == lines.select("order_details_id").distinct().count()
    assert_same(read_summary(spark, out), data_dir, reference_sql("restaurant", "daily_order_stream_summary"))


def test_restarts_and_replays_give_exact_tables(spark, sf0001, stream_setup):
    source, staged, out, menu = stream_setup
    now = time.time()
    _publish(staged[0], source, now - 40)
    _publish(staged[1], source, now - 30)
    run_order_stream(spark, source, out, menu, max_files_per_trigger=1)

    # A failure right after a batch was committed makes Spark replay that batch.
    replay = spark.read.schema(ORDER_DETAILS_SCHEMA).parquet(os.path.join(source, "part-1.parquet"))
    OrderLineSink(out, menu)(replay, 1)

    _publish(staged[2], source, now - 20)
    _publish(staged[3], source, now - 10)
    run_order_stream(spark, source, out, menu, max_files_per_trigger=1)
    run_order_stream(spark, source, out, menu)
    _check(spark, out, sf0001)


def test_failure_halfway_through_a_batch(spark, sf0001, stream_setup):
    source, staged, out, menu = stream_setup
    _publish(staged[0], source, time.time() - 40)
    run_order_stream(spark, source, out, menu)
    before = read_lines(spark, out).count()
    for path in staged[1:]:
        _publish(path, source, time.time() - 20)
    # The menu is read after the lines were written, so a missing one stops the batch in between.
    with pytest.raises(StreamingQueryException):
        run_order_stream(spark, source, out, menu + ".missing")
    assert len(os.listdir(os.path.join(out, "lines"))) > len(os.listdir(os.path.join(out, "daily")))
    assert read_lines(spark, out).count() == before
    run_order_stream(spark, source, out, menu)
    _check(spark, out, sf0001)


def test_every_run_without_a_folder_reads_the_current_file(spark, sf0001, scratch):
    order_lines = pq.read_table(os.path.join(sf0001, "order_details.parquet"))
    for name in ("menu_items", "order_details"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(scratch, f"{name}.parquet"))
    for rows in (order_lines.slice(0, 100), order_lines):
        pq.write_table(rows, os.path.join(scratch, "order_details.parquet"))
        expected = len(set(rows["order_details_id"].to_pylist()))
        assert restaurant.order_lines_stream_ingest(spark, scratch).count() == expected


def test_chosen_days_skip_other_months(spark, stream_setup, capsys):
    source, staged, out, menu = stream_setup
    for path in staged:
        _publish(path, source, time.time() - 40)
    run_order_stream(spark, source, out, menu)
    day = dt.date(2024, 3, 5)
    chosen = read_lines(spark, out, [day])
    assert chosen.count() == read_lines(spark, out).where(F.col("order_date") == day).count() > 0
    chosen.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*order_month.*2024-03", plan), plan
    assert re.search(r"PushedFilters: .*order_date.*2024-03-05", plan), plan
