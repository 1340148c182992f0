"""Layoffs cleaning steps checked against their SQL, plus hand-built cases for each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidewell.jobs import layoffs as jobs
from tidewell.operators.dedup import surplus_rows
from tidewell.plans import layoffs as plan
from tidewell.sources.sinks import write_replace
from tidewell.sources.tables import LAYOFFS_SCHEMA

EXACT = [
    "layoffs_company_count", "layoffs_for_company", "layoffs_duplicates", "layoffs_deduplicated",
    "layoffs_trim_company", "layoffs_industry_variants", "layoffs_canonical_industry",
    "layoffs_clean_country", "layoffs_parsed_dates", "layoffs_industries", "layoffs_null_sentinels",
    "layoffs_blank_null_pairs", "layoffs_fill_industry", "layoffs_drop_unusable", "layoffs_clean",
    "layoffs_clean_intended", "layoffs_by_country_year", "layoffs_top_companies_per_year",
    "layoffs_monthly_running_total", "layoffs_staging", "layoffs_company_waves",
]


def _rows(spark, rows):
    full = [tuple(list(r) + [None] * (9 - len(r))) for r in rows]
    return spark.createDataFrame(full, LAYOFFS_SCHEMA)


def test_dedup_keeps_smallest_percentage_and_leading_space_rows(spark):
    df = _rows(spark, [
        ("Acme", "X", "Retail", "10", "0.2", "1/2/2022", "A", "US", "5"),
        ("Acme", "X", "Retail", "10", "0.1", "1/2/2022", "A", "US", "5"),
        (" Acme", "X", "Retail", "10", "0.3", "1/2/2022", "A", "US", "5"),
    ])
    kept = sorted((r.company, r.percentage_laid_off) for r in plan.layoffs_deduplicated(df).collect())
    assert kept == [(" Acme", "0.3"), ("Acme", "0.1")]
    surplus = plan.layoffs_duplicates(df).collect()
    assert [(r.percentage_laid_off, r.rn) for r in surplus] == [("0.2", 2)]


def test_partition_law_with_repeated_copies(spark):
    base = ("Acme", "X", None, "10", None, "1/2/2022", "A", "US", "5")
    df = _rows(spark, [base] * 4 + [base[:4] + ("0.5",) + base[5:]])
    kept = plan.layoffs_deduplicated(df).collect()
    surplus = plan.layoffs_duplicates(df).collect()
    assert len(kept) == 1 and kept[0].percentage_laid_off == "0.5"
    assert sorted(r.rn for r in surplus) == [2, 3, 4, 5]


def test_surplus_ranks_of_a_row_with_very_many_copies(spark):
    copies = spark.range(25_001).select(F.lit("a").alias("k"))
    found = surplus_rows(copies, ["k"], []).agg(F.count("*"), F.count_distinct("rn"), F.min("rn"), F.max("rn")).first()
    assert tuple(found) == (25_000, 25_000, 2, 25_001)


def test_parsed_dates_lenient(spark):
    df = _rows(spark, [("A", None, None, None, None, " 3/6/2023"), ("B", None, None, None, None, "2/30/2023"),
                       ("C", None, None, None, None, "NULL"), ("D", None, None, None, None, "2022-12-01")])
    got = {r.date: r.parsed_date for r in plan.layoffs_parsed_dates(df).collect()}
    assert got == {" 3/6/2023": dt.date(2023, 3, 6), "2/30/2023": None, "NULL": None,
                   "2022-12-01": dt.date(2022, 12, 1)}


def test_blank_null_pairs_is_product_of_counts(spark):
    df = _rows(spark, [("Shop", "a", ""), ("shop ", "b", "  "), ("Shop", "c", None), ("Shop", "d", None),
                       ("Shop", "e", None), ("Other", "f", None)])
    got = plan.layoffs_blank_null_pairs(df).collect()
    assert sorted(r.industry_1 for r in got) == ["", "", "", "  ", "  ", "  "]
    assert all(r.industry_2 is None for r in got)


def test_clean_job_rerun_gives_same_rows(spark, sf0001, scratch):
    first = jobs.layoffs_clean(spark, sf0001, out_dir=scratch).collect()
    second = jobs.layoffs_clean(spark, sf0001, out_dir=scratch).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def test_only_the_delete_depends_on_the_mode(spark, odd):
    before = jobs.layoffs_fill_industry(spark, odd)
    for mode in ("as_written", "intended"):
        kept = jobs.layoffs_drop_unusable(spark, odd, mode)
        assert kept.exceptAll(before).count() == 0
    empty = "coalesce(total_laid_off, 'NULL') = 'NULL' AND coalesce(percentage_laid_off, 'NULL') = 'NULL'"
    assert before.count() - kept.count() == before.where(empty).count() > 0


def test_existing_working_copy_is_left_alone(spark, odd, scratch):
    path = f"{scratch}/copy"
    stored = jobs.layoffs_staging(spark, odd, path).count()
    with pytest.raises(Exception, match="exist"):
        jobs.layoffs_staging(spark, odd, path)
    assert spark.read.parquet(path).count() == stored


def test_runs_keep_their_own_results(spark, odd, sf0001):
    first = jobs.layoffs_clean(spark, odd)
    rows = first.count()
    jobs.layoffs_clean(spark, sf0001)
    assert first.count() == rows


def test_failed_replace_keeps_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    write_replace(spark.range(5), path)
    with pytest.raises(Exception, match="broken on purpose"):
        write_replace(spark.range(5).selectExpr("if(id < 4, id, raise_error('broken on purpose')) AS id"), path)
    assert spark.read.parquet(path).count() == 5
    assert write_replace(spark.read.parquet(path).where("id > 1"), path).count() == 3


def test_waves_split_only_at_long_gaps(spark):
    days = [("Acme", dt.date(2022, 1, 1)), ("ACME ", dt.date(2022, 4, 1)), ("Acme", dt.date(2022, 6, 30)),
            ("Acme", dt.date(2022, 9, 29)), ("Acme", dt.date(2022, 9, 29)), ("Birch", dt.date(2022, 1, 1))]
    clean = spark.createDataFrame([(c, d, n) for (c, d), n in zip(days, ["5", None, "x", None, None, "7"], strict=True)],
                                  "company string, date date, total_laid_off string")
    got = sorted(tuple(r) for r in plan.layoffs_company_waves(clean).collect())
    assert got == [("ACME ", 1, dt.date(2022, 1, 1), dt.date(2022, 6, 30), 3, 5),
                   ("ACME ", 2, dt.date(2022, 9, 29), dt.date(2022, 9, 29), 2, None),
                   ("Birch", 1, dt.date(2022, 1, 1), dt.date(2022, 1, 1), 1, 7)]
