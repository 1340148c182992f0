"""Comma lists held inside text columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_to_bridge(df: DataFrame, id_col: str, list_col: str, sep: str = ",",
                    out_col: str | None = None) -> DataFrame:
    """One row per list token: ``(id, token)`` with spaces trimmed from both ends of each token.

    A NULL list gives no row; empty tokens give ``''`` and repeated tokens give repeated rows.
    The split is a per-row generator, so it needs no shuffle and keeps the input partitioning.
    """
    out_col = out_col or list_col
    tokens = df.select(F.col(id_col), F.explode(F.split(F.col(list_col), re.escape(sep), -1)).alias("__tok"))
    return tokens.select(F.col(id_col), F.trim(F.col("__tok")).alias(out_col))
