"""Layoffs cleaning: deduplicate, standardise text, repair missing values, drop unusable rows.

The input is a table of layoff events with no key and every column held as text. The steps run in
a fixed order and each one sees the rows of the step before it:

1. ``deduplicated``: drop repeats on the eight-column key (everything but the percentage).
2. ``trim_company``: strip spaces around company names.
3. ``canonical_industry``: every industry starting with ``Crypto`` becomes ``Crypto``.
4. ``clean_country``: drop trailing dots from ``United States...`` spellings.
5. ``null_sentinels``: the text ``NULL`` becomes a real NULL.
6. ``fill_industry``: a NULL industry takes the industry of another row of the same company.
7. ``drop_unusable``: delete rows that carry neither measure.

Two modes exist. ``as_written`` reproduces the original cleaning script exactly, including its
slips: the percentage sentinel is tested on the wrong column (so it never changes), blank
industries are never filled (and can donate), the date stays text, and the final delete tests a
value that was already cleared (so it deletes nothing). ``intended`` does what the script's
comments describe. Text keys compare ignoring case and trailing spaces throughout.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.parse import LAYOFF_DATE_FORMATS, parse_date
from tidewell.functions.text import fold, is_blank, starts_with_folded, trim_spaces, trim_trailing
from tidewell.operators.dedup import keep_first, surplus_rows
from tidewell.operators.fuzzy import COMPANY_SUFFIXES, cluster_names
from tidewell.operators.reports import folded_group, running_total, top_per_group
from tidewell.operators.segments import level_periods
from tidewell.session import stored
from tidewell.sources.tables import LAYOFFS_COLUMNS

DEDUP_KEY = ("company", "location", "industry", "total_laid_off", "date", "stage", "country",
             "funds_raised_millions")


def dedup_order() -> list[Column]:
    """Within a key the row with the smallest percentage text survives; NULL percentages rank last."""
    return [F.col("percentage_laid_off").asc_nulls_last()]


MODES = ("as_written", "intended")
# Rows of one output chunk when a company's blank-by-null pairs are expanded.
PAIR_CHUNK = 100_000


def layoffs_company_count(layoffs: DataFrame) -> DataFrame:
    """Rows that name a company (blank names count), not distinct companies."""
    return layoffs.agg(F.count("company").alias("n"))


def layoffs_for_company(layoffs: DataFrame, name: str = "Casper") -> DataFrame:
    """Raw rows of one company, matched ignoring case and trailing spaces (a leading space differs)."""
    return layoffs.where(fold("company") == F.lit(name.rstrip(" ").lower()))


def layoffs_duplicates(layoffs: DataFrame) -> DataFrame:
    """Every row beyond the first of its eight-column key, with its rank ``rn``."""
    return surplus_rows(layoffs.select(*LAYOFFS_COLUMNS), DEDUP_KEY, dedup_order(), rank_col="rn")


def layoffs_deduplicated(layoffs: DataFrame) -> DataFrame:
    """The first row of every eight-column key; with ``layoffs_duplicates`` it partitions the input."""
    return keep_first(layoffs.select(*LAYOFFS_COLUMNS), DEDUP_KEY, dedup_order())


def layoffs_trim_company(df: DataFrame) -> DataFrame:
    return df.withColumn("company", trim_spaces("company"))


def layoffs_industry_variants(df: DataFrame) -> DataFrame:
    """Distinct spellings starting with ``Crypto`` (ignoring case), before they are merged."""
    crypto = df.where(starts_with_folded("industry", "Crypto"))
    return folded_group(crypto, ["industry"], [])


def layoffs_parsed_dates(df: DataFrame) -> DataFrame:
    """Preview of the date conversion; nothing in the table changes."""
    return df.select("date", parse_date("date", LAYOFF_DATE_FORMATS).alias("parsed_date"))


def layoffs_industries(df: DataFrame) -> DataFrame:
    """Distinct industries, NULL and blank included, labelled by the smallest spelling."""
    return folded_group(df, ["industry"], [])


def layoffs_blank_null_pairs(df: DataFrame) -> DataFrame:
    """Each company's blank-industry rows paired with its NULL-industry rows.

    The output is by definition the product of the two row counts per company, so it is built
    from per-company counts (never a self-join of rows) and expanded in bounded chunks that Spark
    spreads across tasks; a company with a huge product cannot overload one task.
    """
    keyed = df.where(F.col("company").isNotNull()).withColumn("__k", fold("company"))
    blanks = (keyed.where(is_blank("industry")).groupBy("__k", "industry")
              .agg(F.count(F.lit(1)).alias("__nb")))
    nulls = keyed.where(F.col("industry").isNull()).groupBy("__k").agg(F.count(F.lit(1)).alias("__nn"))
    pairs = blanks.join(nulls, "__k").withColumn("__total", F.col("__nb") * F.col("__nn"))
    n_chunks = F.ceil(F.col("__total") / PAIR_CHUNK)
    chunks = pairs.withColumn("__chunk", F.explode(F.sequence(F.lit(0), (n_chunks - 1).cast("long"))))
    size = F.least(F.lit(PAIR_CHUNK).cast("long"), F.col("__total") - F.col("__chunk") * PAIR_CHUNK)
    spread = chunks.repartition("__k", "industry", "__chunk")
    rows = spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return rows.select(F.col("industry").alias("industry_1"), F.lit(None).cast("string").alias("industry_2"))


def laid_off_count(c: str = "total_laid_off") -> Column:
    """The total as a whole number; text that is not one is NULL."""
    return F.col(c).try_cast("bigint")


def layoffs_by_country_year(clean: DataFrame) -> DataFrame:
    year = F.year("date").alias("layoff_year")
    out = folded_group(clean, ["country"], [F.count(F.lit(1)).alias("events"),
                                            F.sum(laid_off_count()).alias("total_laid_off")], plain=[year])
    return out.select("country", "layoff_year", "events", "total_laid_off")


def layoffs_top_companies_per_year(clean: DataFrame, n: int = 5) -> DataFrame:
    dated = clean.where(F.col("date").isNotNull())
    per_company = folded_group(dated, ["company"], [F.sum(laid_off_count()).alias("total_laid_off")],
                               plain=[F.year("date").alias("layoff_year")])
    ranked = top_per_group(per_company.where(F.col("total_laid_off").isNotNull()), ["layoff_year"],
                           [F.desc("total_laid_off"), F.asc("company")], n, rank_col="rank")
    return ranked.select("layoff_year", "company", "total_laid_off", F.col("rank").cast("int"))


def layoffs_monthly_running_total(clean: DataFrame) -> DataFrame:
    monthly = (clean.where(F.col("date").isNotNull())
               .groupBy(F.trunc("date", "month").alias("month"))
               .agg(F.coalesce(F.sum(laid_off_count()), F.lit(0).cast("bigint")).alias("monthly_total")))
    return running_total(monthly, "month", "monthly_total", "running_total", F.year("month"))


def layoffs_company_waves(clean: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Each company's layoffs in waves: who cut once, and who keeps cutting.

    A layoff belongs to the wave of the company's previous one if at most ``max_gap_days`` lie
    between them. Layoffs are first summed per company and day, so a company's series holds at
    most one row per calendar day, however many layoffs it has.
    """
    dated = clean.where(F.col("company").isNotNull() & F.col("date").isNotNull())
    daily = dated.groupBy(fold("company").alias("__k"), "date").agg(
        F.min("company").alias("company"), F.count(F.lit(1)).alias("events"), F.sum(laid_off_count()).alias("laid_off"))
    of_company = Window.partitionBy("__k")
    in_order = of_company.orderBy("date")
    starts = F.coalesce(F.date_diff("date", F.lag("date").over(in_order)) > max_gap_days, F.lit(True))
    return (daily.withColumn("starts", starts.cast("int"))
            .select("__k", "date", "events", "laid_off", F.min("company").over(of_company).alias("company"),
                    F.sum("starts").over(in_order).cast("int").alias("wave"))
            .groupBy("__k", "wave")
            .agg(F.min("company").alias("company"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.sum("events").alias("events"), F.sum("laid_off").alias("total_laid_off"))
            .select("company", "wave", "first_date", "last_date", "events", "total_laid_off"))


def layoffs_level_shifts(clean: DataFrame) -> DataFrame:
    """Periods in which an industry's monthly layoffs keep to one level, and the mean of each.

    Every industry has a value for each month from the first to the last of the whole table, 0
    where nobody was laid off; a missing industry is one of its own. Layoffs are summed per month
    before an industry's months meet in one task, so their number is that of the calendar.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    monthly = stored(clean.where(F.col("date").isNotNull()).groupBy(fold("industry").alias("key"), month)
                     .agg(F.min("industry").alias("industry"), F.coalesce(F.sum(laid_off_count()), F.lit(0)).cast("double").alias("laid_off")))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1)
        series[rows["month"] - first] = rows["laid_off"]
        industry = rows["industry"].min() if rows["industry"].notna().any() else None
        return pd.DataFrame([(industry, first + start, first + end - 1, series[start:end].mean()) for start, end in level_periods(series)],
                            columns=["industry", "from_month", "to_month", "mean_laid_off"])

    found = monthly.groupBy("key").applyInPandas(
        periods, "industry string, from_month int, to_month int, mean_laid_off double")
    first_day = [F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1)).alias(name)
                 for c, name in (("from_month", "first_month"), ("to_month", "last_month"))]
    return found.select("industry", *first_day, "mean_laid_off")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (fold(c) == "null")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def layoffs_company_name_clusters(df: DataFrame) -> DataFrame:
    """Company spellings grouped with the spellings they probably mean, and a canonical name.

    Input: rows with trimmed company names. Names cluster when they share a normal form (case,
    punctuation, accents, spacing and legal suffixes such as Inc or Ltd ignored), or when a rare
    spelling is one typo away from a much more common one (see ``operators.fuzzy``). The canonical name of a cluster is its most frequent
    spelling, ties to the smallest. One row per distinct spelling; ``changed`` marks spellings
    that canonicalisation would rewrite.
    """
    spellings = stored(df.where(F.col("company").isNotNull()).groupBy("company")
                       .agg(F.count(F.lit(1)).alias("rows")), "spellings")
    clusters = cluster_names(spellings, [], "company", "rows", COMPANY_SUFFIXES)
    with_rows = clusters.join(spellings.hint("merge"), "company")
    best = with_rows.groupBy("cluster").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("company").alias("c")))["c"].alias("canonical_company"),
        F.count(F.lit(1)).alias("cluster_spellings"),
        F.sum("rows").alias("cluster_rows"))
    out = with_rows.join(best.hint("merge"), "cluster")
    return out.select("company", "canonical_company", "rows", "cluster_rows", "cluster_spellings",
                      (F.col("company") != F.col("canonical_company")).alias("changed"))
