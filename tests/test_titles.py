"""Title catalogue reports checked against their SQL, plus hand-built cases for each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewell.jobs import titles as jobs
from tidewell.operators.repair import copy_differences, repaired_copy
from tidewell.plans import titles as plan
from tidewell.sources.tables import TITLES_SCHEMA

EXACT = [
    "title_lookup", "title_duplicate_ids", "title_shared_names", "title_duplicate_pairs",
    "titles_deduplicated", "title_directors", "title_genres", "title_cast", "title_countries",
    "title_countries_imputed", "titles_stage", "title_rating_duration_repair", "movies",
    "movie_minutes", "avg_duration_by_genre", "movies_in_genres", "directors_in_all_genres",
    "titles_added_per_year_type", "actor_title_counts", "genre_country_movie_counts",
    "genre_movie_countries", "top_country_for_genre", "directors_with_both_types",
    "director_type_counts", "director_movies_by_year", "top_director_per_year",
    "titles_column_list", "titles_profile_max_lengths", "titles_profile_null_counts",
    "titles_null_mask", "titles_constraint_violations", "titles_load_reconcile",
    "titles_load_damaged_text", "titles_load", "titles_load_repair", "titles_catalogue_build",
    "title_recommendations",
]
MAY_BE_EMPTY = {"title_lookup", "title_duplicate_ids", "titles_constraint_violations"}
ORDERED = {"top_director_per_year": "date_year", "title_shared_names": "title",
           "directors_with_both_types": "distinct_type", "director_movies_by_year": "no_of_movies"}


def _titles(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in TITLES_SCHEMA.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in TITLES_SCHEMA.fields))
    return spark.createDataFrame(full, TITLES_SCHEMA)


def test_dedup_keeps_lowest_id_as_text(spark):
    df = _titles(spark, [{"show_id": "s2", "type": "Movie", "title": "Echo"},
                         {"show_id": "s10", "type": "Movie", "title": "ECHO "},
                         {"show_id": "s3", "type": "TV Show", "title": "Echo"}])
    assert sorted(r.show_id for r in plan.titles_deduplicated(df).collect()) == ["s10", "s3"]


def test_split_keeps_empty_and_repeated_tokens(spark):
    df = _titles(spark, [{"show_id": "s1", "director": "A, B,,A"}, {"show_id": "s2", "director": None}])
    got = sorted(r.director for r in plan.title_directors(df).collect())
    assert got == ["", "A", "A", "B"]


def test_imputation_matches_whole_director_text(spark):
    df = _titles(spark, [{"show_id": "s1", "director": "A", "country": "X, Y"},
                         {"show_id": "s2", "director": "a ", "country": None},
                         {"show_id": "s3", "director": "A, B", "country": None}])
    got = sorted((r.show_id, r.country) for r in plan.title_countries_imputed(df).collect())
    assert got == [("s1", "X"), ("s1", "Y"), ("s2", "X"), ("s2", "Y")]


def test_stage_recovers_duration_and_parses_dates(spark):
    df = _titles(spark, [{"show_id": "s1", "type": "Movie", "title": "A", "rating": "71 min",
                          "date_added": " March 4, 2019"},
                         {"show_id": "s2", "type": "Movie", "title": "B", "duration": "90 min",
                          "date_added": ""}])
    rows = {r.show_id: r for r in plan.titles_stage(df).collect()}
    assert (rows["s1"].duration, rows["s1"].rating, rows["s1"].date_added) == ("71 min", "71 min", dt.date(2019, 3, 4))
    assert rows["s2"].date_added is None
    repaired = {r.show_id: r.rating for r in plan.title_rating_duration_repair(plan.titles_stage(df)).collect()}
    assert repaired["s1"] is None


def test_int_mean_truncates_and_skips_series(spark):
    df = _titles(spark, [{"show_id": "s1", "type": "Movie", "title": "A", "duration": "90 min", "listed_in": "Dramas"},
                         {"show_id": "s2", "type": "Movie", "title": "B", "duration": "91 min", "listed_in": "Dramas"},
                         {"show_id": "s3", "type": "TV Show", "title": "C", "duration": "2 Seasons", "listed_in": "Dramas"}])
    minutes = plan.movie_minutes(plan.movies(plan.titles_stage(df)))
    got = plan.avg_duration_by_genre(minutes, plan.title_genres(df)).collect()
    assert [(r.listed_in, r.avg_duration) for r in got] == [("Dramas", 90)]


def test_top_director_ties_alphabetical_and_null_year(spark):
    df = _titles(spark, [{"show_id": "s1", "type": "Movie", "title": "A", "director": "B", "date_added": "May 1, 2020"},
                         {"show_id": "s2", "type": "Movie", "title": "B", "director": "A", "date_added": "May 2, 2020"},
                         {"show_id": "s3", "type": "Movie", "title": "C", "director": "C"}])
    got = plan.top_director_per_year(plan.director_movies_by_year(plan.title_directors(df), plan.titles_stage(df))).collect()
    assert [(r.director, r.date_year) for r in got] == [("A", 2020), ("C", None)]


def test_one_movie_in_both_genres_qualifies(spark):
    df = _titles(spark, [{"show_id": "s1", "type": "Movie", "title": "A", "director": "D",
                          "listed_in": "Comedies, Horror Movies"}])
    in_genres = plan.movies_in_genres(plan.movies(plan.titles_stage(df)), plan.title_genres(df))
    got = plan.directors_in_all_genres(in_genres, plan.title_directors(df)).collect()
    assert [(r.director, r.no_of_comedy_movies, r.no_of_horror_movies) for r in got] == [("D", 1, 1)]


def test_catalogue_build_rerun_replaces(spark, sf0001, scratch):
    first = jobs.titles_catalogue_build(spark, sf0001, out_dir=scratch).count()
    second = jobs.titles_catalogue_build(spark, sf0001, out_dir=scratch).count()
    bridge = spark.read.parquet(f"{scratch}/title_countries").count()
    assert first == second
    assert bridge == plan.title_countries_imputed(spark.read.parquet(f"{sf0001}/titles.parquet")).count()


def test_every_wanted_genre_has_a_count(spark):
    rows = [("s1", "Comedies"), ("s1", "TV Dramas"), ("s2", "Horror Movies"), ("s3", "Comedies")]
    in_genres = spark.createDataFrame(rows, "show_id string, listed_in string")
    directors = spark.createDataFrame([("s1", "A"), ("s2", "A"), ("s3", "B")], "show_id string, director string")
    got = plan.directors_in_all_genres(in_genres, directors, ("Comedies", "Horror Movies", "TV Dramas")).collect()
    assert [r.asDict() for r in got] == [{"director": "A", "no_of_comedy_movies": 1, "no_of_horror_movies": 1, "no_of_tv_dramas": 1}]


def test_repair_names_every_kind_of_difference(spark):
    source = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("b", None, 2), ("c", "é", 3), ("d", "", 4)], "k string, t string, n int")
    copy = spark.createDataFrame([("a", "x", 1), ("c", "?", 9), ("d", None, 4), ("e", "x", 5)], "k string, t string, n long")
    found = copy_differences(source, copy, "k")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("b", "insert", None), ("c", "update", "t,n"), ("d", "update", "t"), ("e", "delete", None)]
    repaired = repaired_copy(source, copy, found, "k")
    assert repaired.schema == source.schema
    assert sorted(map(tuple, repaired.collect())) == sorted(map(tuple, source.distinct().collect()))


def test_csv_delivery_keeps_text_and_sets_wide_rows_aside(spark, scratch):
    # Made-up rows with everything that is awkward in CSV.
    rows = [{"show_id": "s1", "title": 'Say ""hi"", "you"', "description": "two\nlines, \\ and é "},
            {"show_id": "s2", "title": "", "director": None, "rating": " 7 "}, {"show_id": "s2", "title": "", "rating": " 7 "},
            {"show_id": "s3", "title": "x" * 201}, {"show_id": None, "title": "No id"}]
    titles = _titles(spark, rows)
    titles.write.csv(f"{scratch}/csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    table, rejected = jobs.load_csv_delivery(spark, f"{scratch}/csv")
    assert table.schema == TITLES_SCHEMA and {r.title for r in rejected.collect()} == {"x" * 201, "No id"}
    assert table.count() == 2
    assert set(map(tuple, table.union(rejected).collect())) == set(map(tuple, titles.collect()))
