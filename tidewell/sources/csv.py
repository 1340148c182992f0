"""CSV input.

Catalogue exports carry commas, doubled quotes and newlines inside quoted fields, so rows are read
with ``multiLine`` and ``"`` as the escape character. A multi-line CSV file cannot be split
between tasks, so convert it to Parquet once and read the Parquet copy afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Token that never occurs in the data, so a quoted empty field stays ''; an unquoted empty field
# is still read as NULL.
UNUSED_NULL_TOKEN = "\u0000<null>\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True, keep_blank: bool = True) -> DataFrame:
    """Read a headered CSV; with no ``schema`` the types are inferred (an extra pass, exploration only)."""
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"').option("quote", '"').option("encoding", "UTF-8"))
    if keep_blank:
        reader = reader.option("nullValue", UNUSED_NULL_TOKEN)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
