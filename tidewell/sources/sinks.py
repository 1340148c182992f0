"""Writing tables: replace, append, snapshot, typed recreate and external databases.

Tables are Parquet folders. Spark's commit protocol writes each task's files to a staging area and
publishes them only when the job commits, so a lost executor makes its tasks rerun instead of
leaving partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.session import stored


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` (schema and rows) and return a reader of what was stored.

    The rows are first written in full to the shared folder. So a job that fails on the way leaves
    the old table as it was, and a table can be replaced by rows computed from itself.
    """
    writer = stored(df, "replacement").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Store a job's output and return what was stored.

    With ``out_dir`` it replaces the table ``name`` there. Otherwise it goes to a new folder under
    the shared folder, so runs never touch each other's results.
    """
    return write_replace(df, f"{out_dir}/{name}") if out_dir else stored(df, name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, matched by name and cast to the target types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_append(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Append rows to a typed table, by column name, cast to the table's declared types."""
    conform(df, schema).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def recreate_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Drop the table at ``path`` and create it empty with the declared schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def snapshot_table(df: DataFrame, path: str) -> DataFrame:
    """``SELECT ... INTO``: store a result as a new table; fails if the table already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Load rows into a table of an external relational database through JDBC.

    ``mode='overwrite'`` with ``truncate`` keeps the target's declared column types (so Unicode
    text columns stay Unicode) and replaces its rows. Each Spark partition writes over its own
    connection; ``num_partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"truncate": "true", **(properties or {})}
    out.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back through JDBC."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
