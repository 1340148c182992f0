"""Name clustering rules on hand-built names (made up for the test), and run on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewell.jobs import layoffs as layoff_jobs
from tidewell.jobs import titles as title_jobs
from tidewell.operators import fuzzy, graph
from tidewell.operators.fuzzy import COMPANY_SUFFIXES, cluster_names, typo_anchors, typo_keys
from tidewell.plans.layoffs import layoffs_company_name_clusters
from tidewell.plans.titles import title_fuzzy_duplicates
from tidewell.session import stored


def _clusters(spark, rows):
    df = spark.createDataFrame(rows, "company string, rows long")
    out = cluster_names(df, [], "company", "rows", COMPANY_SUFFIXES).collect()
    return {r.company: r.cluster for r in out}


def test_normal_form_suffix_accent_and_typo_rules(spark):
    got = _clusters(spark, [
        ("Acme Inc", 4), ("ACME, Inc.", 1), (" acme ", 2),
        ("Globex Corporation", 10), ("Globx Corporation", 1),
        ("Initech", 5), ("Initrech", 5),
        ("Zoë Media", 3), ("Zoe Media", 1),
        ("Blue Garden", 2), ("Garden Blue", 2),
        (None, 7), ("Inc", 1),
    ])
    assert got["Acme Inc"] == got["ACME, Inc."] == got[" acme "] == "acme"
    assert got["Globex Corporation"] == got["Globx Corporation"] == "globex"
    assert got["Initech"] != got["Initrech"]
    assert got["Zoë Media"] == got["Zoe Media"] == "zoe media"
    assert got["Blue Garden"] != got["Garden Blue"]
    assert got["Inc"] == "inc"
    assert None not in got


def test_company_clusters_cover_every_spelling(spark, odd):
    out = layoff_jobs.layoffs_company_name_clusters(spark, odd)
    trimmed = layoff_jobs.layoffs_trim_company(spark, odd).where("company IS NOT NULL")
    assert out.count() == trimmed.select("company").distinct().count()
    assert out.agg({"rows": "sum"}).collect()[0][0] == trimmed.count()
    bad = out.where("cluster_rows < rows OR (NOT changed AND company != canonical_company)").count()
    assert bad == 0


def test_title_clusters_span_distinct_spellings(spark, odd):
    out = title_jobs.title_fuzzy_duplicates(spark, odd).collect()
    by_cluster = {}
    for r in out:
        by_cluster.setdefault((r.type, r.cluster_title), set()).add(r.title.rstrip(" ").lower())
    assert all(len(v) >= 2 for v in by_cluster.values())


def test_one_typo_links_and_two_do_not(spark):
    got = _clusters(spark, [
        ("abcdefgh", 30), ("bcdefghi", 1),                   # two edits apart
        ("Rocky 2", 30), ("Rocky 3", 1),                     # another number
        ("Northwind", 9), ("Nortwhind", 1), ("Northwynd", 1), ("Northwindd", 1),
        ("Meta", 50), ("Mtea", 1), ("Beta", 20),             # short names need more evidence
    ])
    assert got["abcdefgh"] != got["bcdefghi"] and got["Rocky 2"] != got["Rocky 3"]
    assert {got[n] for n in ("Northwind", "Nortwhind", "Northwynd", "Northwindd")} == {"northwind"}
    assert got["Meta"] == got["Mtea"] == "meta" != got["Beta"]


def test_titles_that_occur_once_are_compared(spark):
    rows = [("s1", "Movie", "The Silent Harbour"), ("s2", "Movie", "The Silent Harbor"), ("s3", "TV Show", "The Silent Harbor"),
            ("s4", "Movie", "Another Film 2"), ("s5", "Movie", "Another Film 3"),
            ("s6", "Movie", "Harbour Lights II"), ("s7", "Movie", "Harbour Lights III")]
    titles = spark.createDataFrame(rows, "show_id string, type string, title string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("director", "cast")], F.lit(2001).alias("release_year"))
    assert sorted(r.show_id for r in title_fuzzy_duplicates(titles).collect()) == ["s1", "s2"]


def test_typo_keys_move_once_and_never_to_the_driver(spark):
    names = spark.createDataFrame([(1, "harbor"), (2, "harbour"), (3, "garden")], "__n long, name string")
    variants = names.select("__n", F.explode(typo_keys(F.col("name"))).alias("t")).select("__n", F.col("t.key").alias("__key"), "t.whole")
    anchors = typo_anchors(variants)
    plan = anchors._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan
    assert [tuple(r) for r in anchors.collect()] == [(1, 2)]


def test_company_names_are_never_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, *name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, *name)

    monkeypatch.setattr(fuzzy, "stored", noted)
    monkeypatch.setattr(graph, "stored", noted)
    rows = spark.createDataFrame([("Northwind",)] * 9 + [("Nortwhind",), ("Globex",)], "company string")
    out = layoffs_company_name_clusters(rows)
    plans.append(out._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)
    assert {r.company: r.canonical_company for r in out.collect()} == {"Northwind": "Northwind", "Nortwhind": "Northwind", "Globex": "Globex"}
