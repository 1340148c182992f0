"""tidewell: load, profile, clean and report on tabular data with Spark.

The package is a set of plain functions from DataFrames to DataFrames, so every step composes
with ``DataFrame.transform`` and stays one lazy plan that Catalyst can optimise end to end.

- ``tidewell.functions``: column expressions (case-folded text keys, trims, date and integer parsing).
- ``tidewell.operators``: reusable row, dedup, list, aggregate, profile and graph operators.
- ``tidewell.sources``: table, CSV and database reads and writes, and declared-schema checks.
- ``tidewell.plans``: the three workloads (title catalogue, layoffs cleaning, restaurant orders).
- ``tidewell.streaming``: the order-line stream ingest and its running daily summary.
- ``tidewell.jobs``: one ``(spark, data_dir)`` entry point per report, reading the stored tables.
"""

from tidewell.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
