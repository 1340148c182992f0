"""Column profiling as distributed jobs: one pass over the table per profile, never a local copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(wide: DataFrame, names: list[str], value_col: str, value_type: str) -> DataFrame:
    """One-row wide aggregate to ``(position, column_name, value)`` rows, in column order."""
    pairs = ", ".join(f"{i + 1}, '{n}', `{n}`" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (position, column_name, {value_col})").select(
        F.col("position").cast("int"), "column_name", F.col(value_col).cast(value_type))


def list_columns(df: DataFrame) -> DataFrame:
    """The columns in table order as ``(position, column_name)``, from the table's schema."""
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType())])
    return df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(df.columns)], schema)


def max_lengths(df: DataFrame) -> DataFrame:
    """Longest non-null value of every column, in characters of its text form; NULL if all NULL."""
    wide = df.agg(*[F.max(F.length(F.col(c).cast("string"))).alias(c) for c in df.columns])
    return _stack(wide, df.columns, "max_length", "int")


def null_mask(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row and column, whether the cell is NULL (NaN counts as NULL for floating columns)."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            out.append(c)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out.append((c.isNull() | F.isnan(c)).alias(f.name))
        else:
            out.append(c.isNull().alias(f.name))
    return df.select(*out)


def null_counts(df: DataFrame) -> DataFrame:
    """NULL cells per column, every column listed."""
    mask = null_mask(df)
    wide = mask.agg(*[F.count_if(F.col(c)).alias(c) for c in df.columns])
    return _stack(wide, df.columns, "null_count", "bigint").select("column_name", "null_count")


def reconcile_counts(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Row counts of a source and its loaded copy, their difference and whether they agree."""
    loaded_rows = loaded.agg(F.count(F.lit(1))).scalar()
    out = source.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("loaded_rows", loaded_rows)
    return out.select("source_rows", "loaded_rows",
                      (F.col("source_rows") - F.col("loaded_rows")).alias("missing_rows"),
                      (F.col("source_rows") == F.col("loaded_rows")).alias("complete"))


def changed_text(source: DataFrame, loaded: DataFrame, key: str, col: str) -> DataFrame:
    """Keys whose text in ``col`` differs between a source and its loaded copy (NULL = NULL)."""
    a = source.select(key, F.col(col).alias(f"source_{col}")).distinct()
    b = loaded.select(key, F.col(col).alias(f"loaded_{col}")).distinct()
    joined = a.join(b, key)
    return joined.where(~F.col(f"source_{col}").eqNullSafe(F.col(f"loaded_{col}")))
