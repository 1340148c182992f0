"""Title catalogue jobs over a data folder holding ``titles`` (and ``titles_loaded`` for load checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import profile
from tidewell.operators.repair import copy_differences, repaired_copy
from tidewell.plans import titles as plan
from tidewell.plans.titles import predict, recommend, works
from tidewell.session import run_dir, stored
from tidewell.sources.constraints import constraint_violations
from tidewell.sources.csv import read_csv
from tidewell.sources.sinks import recreate_table, save_table, snapshot_table, write_append
from tidewell.sources.tables import TITLES_SCHEMA, TITLES_WIDTHS, read_table, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.titles_stage(_raw(spark, data_dir))


def title_lookup(spark: SparkSession, data_dir: str, show_id: str = "s5023") -> DataFrame:
    return plan.title_lookup(_raw(spark, data_dir), show_id)


def title_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_duplicate_ids(_raw(spark, data_dir))


def title_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_shared_names(_raw(spark, data_dir))


def title_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_duplicate_pairs(_raw(spark, data_dir))


def titles_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.titles_deduplicated(_raw(spark, data_dir))


def title_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_directors(_raw(spark, data_dir))


def title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_genres(_raw(spark, data_dir))


def title_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_cast(_raw(spark, data_dir))


def title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_countries(_raw(spark, data_dir))


def title_countries_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_countries_imputed(_raw(spark, data_dir))


def titles_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir)


def title_rating_duration_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_rating_duration_repair(_stage(spark, data_dir))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.movies(_stage(spark, data_dir))


def movie_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.movie_minutes(plan.movies(_stage(spark, data_dir)))


def avg_duration_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    minutes = plan.movie_minutes(plan.movies(plan.titles_stage(raw)))
    return plan.avg_duration_by_genre(minutes, plan.title_genres(raw))


def movies_in_genres(spark: SparkSession, data_dir: str, genres=plan.DEFAULT_GENRES) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.movies_in_genres(plan.movies(plan.titles_stage(raw)), plan.title_genres(raw), genres)


def directors_in_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    in_genres = plan.movies_in_genres(plan.movies(plan.titles_stage(raw)), plan.title_genres(raw))
    return plan.directors_in_all_genres(in_genres, plan.title_directors(raw))


def titles_added_per_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.titles_added_per_year_type(_stage(spark, data_dir))


def actor_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.actor_title_counts(plan.title_cast(raw), plan.titles_stage(raw))


def genre_country_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.genre_country_movie_counts(plan.title_genres(raw), plan.title_countries_imputed(raw),
                                           plan.titles_stage(raw))


def genre_movie_countries(spark: SparkSession, data_dir: str, genre: str = "Comedies") -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.genre_movie_countries(plan.title_genres(raw), plan.title_countries_imputed(raw),
                                      plan.titles_stage(raw), genre)


def top_country_for_genre(spark: SparkSession, data_dir: str, genre: str = "Comedies") -> DataFrame:
    return plan.top_country_for_genre(genre_movie_countries(spark, data_dir, genre))


def directors_with_both_types(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.directors_with_both_types(plan.title_directors(raw), plan.titles_stage(raw))


def director_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.director_type_counts(plan.title_directors(raw), plan.titles_stage(raw))


def director_movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.director_movies_by_year(plan.title_directors(raw), plan.titles_stage(raw))


def top_director_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.top_director_per_year(plan.director_year_counts(plan.title_directors(raw), plan.titles_stage(raw)))


def approx_distinct_directors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return plan.approx_distinct_directors_per_country(plan.title_countries_imputed(raw), plan.title_directors(raw))


# Loading and profiling

def titles_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.list_columns(_raw(spark, data_dir))


def titles_profile_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.max_lengths(_raw(spark, data_dir))


def titles_profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_raw(spark, data_dir))


def titles_null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_mask(_raw(spark, data_dir), keep=("show_id",))


def titles_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(_raw(spark, data_dir), "show_id", TITLES_WIDTHS)


def titles_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.reconcile_counts(_raw(spark, data_dir), read_table(spark, data_dir, "titles_loaded"))


def titles_load_damaged_text(spark: SparkSession, data_dir: str, column: str = "title") -> DataFrame:
    return profile.changed_text(_raw(spark, data_dir), read_table(spark, data_dir, "titles_loaded"),
                                "show_id", column)


def titles_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw catalogue with its declared schema, report rule violations, store it typed.

    Violations are written beside the table for review; rows are stored even when a value is
    wider than declared. A row delivered twice is stored once.
    """
    raw = spark.read.schema(TITLES_SCHEMA).parquet(table_path(data_dir, "titles"))
    save_table(constraint_violations(raw, "show_id", TITLES_WIDTHS), "titles_violations", out_dir)
    return save_table(raw.distinct(), "titles_raw", out_dir)


def titles_load_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the lossy copy ``titles_loaded`` back in line with ``titles``; returns what was changed.

    The repaired table is stored and compared with the source once more: a difference left is an error.
    """
    source, copy = _raw(spark, data_dir), read_table(spark, data_dir, "titles_loaded")
    changes = save_table(copy_differences(source, copy, "show_id"), "titles_repairs", out_dir)
    repaired = save_table(repaired_copy(source, copy, changes, "show_id"), "titles_repaired", out_dir)
    if not copy_differences(source, repaired, "show_id").isEmpty():
        raise RuntimeError("the repaired titles still differ from their source")
    return changes


def load_csv_delivery(spark: SparkSession, csv_path: str) -> tuple[DataFrame, DataFrame]:
    """Load a catalogue delivered as CSV; returns the typed table and the quarantined rows.

    Rows without an id, or with text wider than declared, go to quarantine whole. The others are
    appended to a new typed table. Types are declared, never guessed, and a row delivered twice is
    stored once. Every run has its own folder.
    """
    folder = run_dir(spark, "titles-delivery")
    fits = F.col("show_id").isNotNull()
    for column, width in TITLES_WIDTHS.items():
        fits &= F.coalesce(F.char_length(column) <= width, F.lit(True))
    delivered = stored(read_csv(spark, csv_path, TITLES_SCHEMA).distinct().withColumn("fits", fits), "titles-csv")
    rejected = snapshot_table(delivered.where(~F.col("fits")).drop("fits"), f"{folder}/quarantine")
    recreate_table(spark, f"{folder}/titles", TITLES_SCHEMA)
    return write_append(delivered.where("fits"), f"{folder}/titles", TITLES_SCHEMA), rejected


def titles_catalogue_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole catalogue job: write the bridges, the imputed country bridge and the stage table.

    Every output is replaced, and the imputed bridge is derived from the raw table each run, so
    a rerun gives the same rows and never adds imputed countries twice. The raw rows are stored
    once as a typed table first and every output is built from that stored copy.
    """
    raw = titles_load(spark, data_dir, out_dir)
    save_table(plan.title_directors(raw), "title_directors", out_dir)
    save_table(plan.title_genres(raw), "title_genres", out_dir)
    save_table(plan.title_cast(raw), "title_cast", out_dir)
    save_table(plan.title_countries_imputed(raw), "title_countries", out_dir)
    return save_table(plan.titles_stage(raw), "titles_stage", out_dir)


def director_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.director_collaboration_components(plan.title_directors(_raw(spark, data_dir)))


def director_reach(spark: SparkSession, data_dir: str, jump: float = 0.15) -> DataFrame:
    """Directors by how central they are among the people they direct with."""
    return plan.director_reach(plan.title_directors(_raw(spark, data_dir)), jump)


def title_fuzzy_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_fuzzy_duplicates(_raw(spark, data_dir))


def title_country_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.title_country_predictor(_raw(spark, data_dir))


def regional_country_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same prediction for the regional catalogue, whose people mostly work in one country."""
    return predict.title_country_predictor(read_table(spark, data_dir, "titles_regional"))


def title_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles that have most people in common with each title, to suggest what to watch next."""
    return recommend.title_recommendations(read_table(spark, data_dir, "titles"), k)


def catalogues_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge three services' catalogues into one that has each work once, and tells who carries it.

    Stores the works, and the entries with the work that each belongs to.
    """
    catalogues = {service: read_table(spark, data_dir, table)
                  for service, table in (("titles", "titles"), ("regional", "titles_regional"), ("compiled", "titles_compiled"))}
    entries = save_table(works.catalogue_entries(catalogues), "catalogue_entries", out_dir)
    return save_table(works.merged_works(entries), "catalogue_works", out_dir)
