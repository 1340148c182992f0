"""Which entries are the same work, on entries made up for the test and on the catalogues."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewell.jobs import titles as jobs
from tidewell.plans.titles.works import same_works, work_title

ENTRY = "entry string, type string, title string, director string, cast string, release_year int"


def test_usual_spellings_share_a_form(spark):
    spellings = ["The Red Door & the Sea II", "red door and the sea 2, The", "THE RED  DOOR AND THE SEA II!", "Réd Door and the Séa II",
                 "Réd Door and the Sea 2"]
    others = ["The Red Door and the Sea", "The Red Door and the Sea III", "The", "!!!", None]
    forms = [r[0] for r in spark.createDataFrame([(t,) for t in spellings + others], "t string").select(work_title(F.col("t"))).collect()]
    assert set(forms[:5]) == {"red door and the sea 2"}
    assert forms[5:] == ["red door and the sea", "red door and the sea 3", "the", "", None]


def test_title_people_and_year_decide(spark):
    rows = [
        ("a1", "Movie", "The Long Road", "Ann Lee", "Bo, Cy", 2010), ("a2", "Movie", "Long Raod", None, "cy", 2011),
        ("a3", "Movie", "The Long Toad", "Di Fox", "Ed", 2010),        # another work, one letter apart
        ("a4", "Movie", "The Long Road II", "Ann Lee", "Bo", 2011),    # a sequel
        ("a5", "TV Show", "The Long Road", "Ann Lee", "Bo", 2010),     # another type
        ("a6", "Movie", "The Long Road", "Ann Lee", "Bo", 1990),       # an early version
        ("b1", "Movie", "Harbour", "Flo", None, 2001), ("b2", "Movie", "HARBOUR", None, None, 2002),   # the only one of that year
        ("b3", "Movie", "Harbour", "Gus", None, 2015), ("b4", "Movie", "Harbour", "gus", None, None),  # no year, but the director
        ("b5", "Movie", "harbour", None, None, None),                  # may be either
        ("c1", "Movie", "Only Title", None, None, None), ("c2", "Movie", "Only Title!", None, None, None),
        ("d1", "Movie", "?", None, None, None), ("d2", "Movie", "!", None, None, None), ("d3", None, None, "Flo", None, 2001),
    ]
    found = {r.entry: r.work for r in same_works(spark.createDataFrame(rows, ENTRY)).collect()}
    joined = {"a2": "a1", "b2": "b1", "b4": "b3", "c2": "c1"}
    assert found == {r[0]: joined.get(r[0], r[0]) for r in rows}
    assert same_works(spark.createDataFrame([], ENTRY)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_keeps_every_entry_in_one_work(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    works = jobs.catalogues_merge(spark, data_dir).cache()
    tables = {"titles": "titles", "regional": "titles_regional", "compiled": "titles_compiled"}
    ids = {s: spark.read.parquet(f"{data_dir}/{t}.parquet").select("show_id").distinct().count() for s, t in tables.items()}
    assert works.agg(F.sum("entries")).first()[0] == sum(ids.values())
    assert works.select("work").distinct().count() == works.count() < sum(ids.values())
    assert works.where("services = 'compiled,titles'").count() > 0.1 * ids["compiled"]
