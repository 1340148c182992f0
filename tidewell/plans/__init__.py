"""The three workloads, each a module of DataFrame-to-DataFrame steps.

Beside each workload's code lies one ``.sql`` file per report: the same result written in plain
SQL over tables named like the inputs, used by the tests to check the Spark plans against an
independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(workload: str, name: str) -> str:
    """Text of the SQL file ``name`` that sits beside a workload's code."""
    return resources.files(f"tidewell.plans.{workload}").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names(workload: str) -> list[str]:
    """Names of all SQL files of a workload."""
    folder = resources.files(f"tidewell.plans.{workload}")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
