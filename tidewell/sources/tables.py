"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the raw title catalogue, with the maximum text width of every column.
TITLES_SCHEMA = T.StructType([
    T.StructField("show_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("director", T.StringType()),
    T.StructField("cast", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("rating", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("listed_in", T.StringType()),
    T.StructField("description", T.StringType()),
])
TITLES_WIDTHS = {
    "show_id": 10, "type": 10, "title": 200, "director": 250, "cast": 1000, "country": 200,
    "date_added": 50, "rating": 10, "duration": 10, "listed_in": 100, "description": 500,
}

LAYOFFS_COLUMNS = ("company", "location", "industry", "total_laid_off", "percentage_laid_off",
                   "date", "stage", "country", "funds_raised_millions")
LAYOFFS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LAYOFFS_COLUMNS])

MENU_SCHEMA = T.StructType([
    T.StructField("menu_item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])
ORDER_DETAILS_SCHEMA = T.StructType([
    T.StructField("order_details_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("item_id", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Every row of a stored table; with ``columns``, only those are read from the files."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
