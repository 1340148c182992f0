"""Layoffs cleaning steps and reports as runnable jobs over a data folder holding ``layoffs``.

Each step job runs the chain up to and including its step, so it shows the rows that step sees
and produces in the full cleaning job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import dependencies
from tidewell.plans import layoffs as plan
from tidewell.session import run_dir
from tidewell.sources.sinks import save_table, snapshot_table
from tidewell.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoffs")


def _trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_trim_company(plan.layoffs_deduplicated(_raw(spark, data_dir)))


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_clean_country(plan.layoffs_canonical_industry(_trimmed(spark, data_dir)))


def _sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_null_sentinels(_countries(spark, data_dir))


def layoffs_company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_company_count(_raw(spark, data_dir))


def layoffs_for_company(spark: SparkSession, data_dir: str, name: str = "Casper") -> DataFrame:
    return plan.layoffs_for_company(_raw(spark, data_dir), name)


def layoffs_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_duplicates(_raw(spark, data_dir))


def layoffs_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_deduplicated(_raw(spark, data_dir))


def layoffs_trim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir)


def layoffs_industry_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_industry_variants(_trimmed(spark, data_dir))


def layoffs_canonical_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_canonical_industry(_trimmed(spark, data_dir))


def layoffs_clean_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _countries(spark, data_dir)


def layoffs_parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_parsed_dates(_countries(spark, data_dir))


def layoffs_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_industries(_countries(spark, data_dir))


def layoffs_null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sentinels(spark, data_dir)


def layoffs_blank_null_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_blank_null_pairs(_sentinels(spark, data_dir))


def layoffs_fill_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_fill_industry(_sentinels(spark, data_dir))


def layoffs_drop_unusable(spark: SparkSession, data_dir: str, mode: str = "as_written") -> DataFrame:
    """Rows left after the delete; ``mode`` decides only which rows that deletes."""
    return plan.layoffs_drop_unusable(layoffs_fill_industry(spark, data_dir), mode)


def layoffs_staging(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store an unchanged working copy of the raw layoffs as a new table, and read it back.

    Fails if a table exists at ``path``, which stays as it was. Without a path, each run takes a
    new folder.
    """
    return snapshot_table(_raw(spark, data_dir), path or run_dir(spark, "layoffs-staging"))


def layoffs_clean(spark: SparkSession, data_dir: str, mode: str = "as_written",
                  out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: store a staging copy, clean it, replace the clean table, read it back.

    The staging copy is the input exactly as delivered; the cleaning plan reads the stored copy,
    so reruns start from the same rows and give the same result.
    """
    suffix = "" if mode == "as_written" else "_intended"
    staging = save_table(_raw(spark, data_dir), f"layoff_staging{suffix}", out_dir)
    return save_table(plan.layoffs_clean(staging, mode), f"layoffs_clean{suffix}", out_dir)


def layoffs_clean_intended(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return layoffs_clean(spark, data_dir, "intended", out_dir)


def _intended(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_clean(_raw(spark, data_dir), "intended")


def layoffs_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_by_country_year(_intended(spark, data_dir))


def layoffs_top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_top_companies_per_year(_intended(spark, data_dir))


def layoffs_monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_monthly_running_total(_intended(spark, data_dir))


def layoffs_company_waves(spark: SparkSession, data_dir: str, max_gap_days: int = 90) -> DataFrame:
    return plan.layoffs_company_waves(_intended(spark, data_dir), max_gap_days)


def layoffs_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which an industry's level of layoffs changed, with the level before and after."""
    return plan.layoffs_level_shifts(_intended(spark, data_dir))


def layoffs_company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.layoffs_company_name_clusters(_trimmed(spark, data_dir))


def reported_company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name clusters of layoffs typed in by hand from news reports, which hold many misspellings."""
    return plan.layoffs_company_name_clusters(plan.layoffs_trim_company(read_table(spark, data_dir, "layoffs_reported")))


def column_dependencies(spark: SparkSession, data_dir: str, max_columns: int = 3, max_broken: float = 0.05) -> DataFrame:
    """Layoff columns that decide another one: which gaps other rows can fill, and how many rows break the rule."""
    return dependencies.column_dependencies(read_table(spark, data_dir, "layoffs"), max_columns, max_broken)
