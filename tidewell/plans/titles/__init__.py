"""Title catalogue: audit the raw catalogue, split its lists into bridges, impute missing countries,
build the deduplicated stage table, and answer the catalogue questions.

The raw table holds one row per ``show_id`` but may deliver a row twice as an exact copy, so every
step that reads it first reduces it to distinct rows. Titles, names and labels compare ignoring
case and trailing spaces, and grouped output is labelled by the smallest original spelling.

Bridges (``title_directors``, ``title_genres``, ``title_cast``, ``title_countries``) are split
from the raw table, not the stage table, so titles that deduplication drops still appear in
them; reports join bridges to the stage table on ``show_id``, which removes those titles again.

Scale notes. Splitting is a per-row generator with no shuffle. The stage table costs one shuffle
on the folded (title, type) key, with ``row_number() = 1`` planned as a WindowGroupLimit that
trims every key to one row per map partition before the exchange. Bridge-to-stage joins are
sort-merge joins on ``show_id`` (or broadcasts when AQE sees a small side); director and genre
keys are skewed, and grouped counts on them use partial aggregation before any shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.parse import CATALOGUE_DATE_FORMATS, parse_date
from tidewell.functions.text import fold, folded_equals, folded_isin, replace_text
from tidewell.operators.centrality import walk_shares
from tidewell.operators.dedup import duplicate_keys, keep_first
from tidewell.operators.graph import connected_components
from tidewell.operators.lists import split_to_bridge
from tidewell.operators.reports import folded_group, int_mean, top_per_group
from tidewell.plans.titles.works import same_works
from tidewell.session import stored

STAGE_COLUMNS = ("show_id", "type", "title", "date_added", "release_year", "rating", "duration", "description")
DEFAULT_GENRES = ("Comedies", "Horror Movies")
GENRE_COUNTS = {"Comedies": "no_of_comedy_movies", "Horror Movies": "no_of_horror_movies"}
DURATION_PATTERN = r"(?i)^[0-9]+ (min|seasons?)$"


def unique_titles(titles: DataFrame) -> DataFrame:
    """One row per ``show_id``: repeated deliveries are exact copies, removed by ``distinct``."""
    return titles.distinct()


# Audits of the raw catalogue

def title_lookup(titles: DataFrame, show_id: str = "s5023") -> DataFrame:
    """The raw row of one id (exact match); the filter reaches the Parquet scan."""
    return unique_titles(titles.where(F.col("show_id") == show_id))


def title_duplicate_ids(titles: DataFrame) -> DataFrame:
    """Ids held by more than one raw row (every row counted, repeats included)."""
    return duplicate_keys(titles, ["show_id"], folded=False, count_col="n").select("show_id", "n")


def title_shared_names(titles: DataFrame) -> DataFrame:
    """Every row whose title (folded) occurs on at least two rows, ordered by title.

    Shared titles are found by a grouped count and applied as a semi-join, so even a title held
    by a large share of the catalogue is counted with partial aggregation rather than gathered.
    """
    rows = unique_titles(titles).withColumn("__k", fold("title"))
    shared = (rows.where(F.col("__k").isNotNull()).groupBy("__k").agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).select("__k"))
    return rows.join(shared, "__k", "left_semi").drop("__k").orderBy("title", "show_id")


def title_duplicate_pairs(titles: DataFrame) -> DataFrame:
    """(title, type) groups held by two or more ids."""
    rows = unique_titles(titles.select("show_id", "title", "type"))
    groups = folded_group(rows, ["title", "type"], [F.count_distinct("show_id").alias("__ids")])
    return groups.where(F.col("__ids") >= 2).select("title", "type")


def titles_deduplicated(titles: DataFrame) -> DataFrame:
    """One row per folded (title, type): the lowest ``show_id`` compared as text, with ``rnk = 1``.

    Copies of a delivered row share its key, so this step removes them too.
    """
    kept = keep_first(titles, ["title", "type"], [F.col("show_id").asc()], rank_col="rnk", total_order=True)
    return kept.withColumn("rnk", F.col("rnk").cast("int"))


# Bridges

def _pairs(titles: DataFrame, col: str) -> DataFrame:
    return titles.select("show_id", col).distinct()


def title_directors(titles: DataFrame) -> DataFrame:
    return split_to_bridge(_pairs(titles, "director"), "show_id", "director")


def title_genres(titles: DataFrame) -> DataFrame:
    return split_to_bridge(_pairs(titles, "listed_in"), "show_id", "listed_in")


def title_cast(titles: DataFrame) -> DataFrame:
    return split_to_bridge(_pairs(titles, "cast"), "show_id", "cast")


def title_countries(titles: DataFrame) -> DataFrame:
    return split_to_bridge(_pairs(titles, "country"), "show_id", "country")


def director_countries(directors: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (director, country) pairs, both folded, from titles that list both."""
    joined = directors.join(countries, "show_id")
    pairs = folded_group(joined, ["country"], [], plain=[fold("director").alias("director_key")])
    return pairs.select("director_key", "country")


def title_countries_imputed(titles: DataFrame) -> DataFrame:
    """The country bridge plus, for every title without a country, the countries of its director.

    The title's whole director text is matched to single director names, so a title listing
    several directors gets nothing. Director-country pairs are made distinct before they are
    joined, and the result is derived from the bridge each time, so a rerun never adds rows twice.
    """
    countries = title_countries(titles)
    known = director_countries(title_directors(titles), countries)
    missing = (titles.where(F.col("country").isNull() & F.col("director").isNotNull())
               .select("show_id", fold("director").alias("director_key")).distinct())
    imputed = missing.join(known, "director_key").select("show_id", "country")
    return countries.unionByName(imputed)


# Stage table and its derivatives

def titles_stage(titles: DataFrame) -> DataFrame:
    """Deduplicated titles with ``date_added`` parsed and a missing duration taken from ``rating``."""
    kept = titles_deduplicated(titles)
    return kept.select(
        "show_id", "type", "title",
        parse_date("date_added", CATALOGUE_DATE_FORMATS).alias("date_added"),
        "release_year", "rating",
        F.coalesce(F.col("duration"), F.col("rating")).alias("duration"),
        "description")


def title_rating_duration_repair(stage: DataFrame) -> DataFrame:
    """Stage rows with a duration held in ``rating`` cleared from ``rating``."""
    misplaced = F.trim(F.col("rating")).rlike(DURATION_PATTERN)
    return stage.withColumn("rating", F.when(misplaced, F.lit(None).cast("string")).otherwise(F.col("rating")))


def movies(stage: DataFrame) -> DataFrame:
    return stage.where(folded_equals("type", "Movie"))


def movie_minutes(movie_rows: DataFrame) -> DataFrame:
    minutes = F.trim(replace_text("duration", " min", "")).try_cast("int")
    return movie_rows.withColumn("duration_minutes", minutes)


def avg_duration_by_genre(minutes: DataFrame, genres: DataFrame) -> DataFrame:
    joined = minutes.join(genres, "show_id")
    out = folded_group(joined, ["listed_in"], [int_mean("duration_minutes").cast("int").alias("avg_duration")])
    return out.select("listed_in", "avg_duration")


def movies_in_genres(movie_rows: DataFrame, genres: DataFrame,
                     wanted: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """One row per movie and matching genre token; a movie in two wanted genres gives two rows."""
    chosen = genres.where(folded_isin("listed_in", list(wanted)))
    return movie_rows.join(chosen, "show_id").select(*STAGE_COLUMNS, "listed_in")


def directors_in_all_genres(in_genres: DataFrame, directors: DataFrame,
                            wanted: Sequence[str] = DEFAULT_GENRES,
                            count_names: Sequence[str] | None = None) -> DataFrame:
    """Directors whose movies cover every wanted genre, with a row count per genre.

    ``count_names`` names the count of each genre. By default the count of ``TV Dramas`` is called
    ``no_of_tv_dramas``, and those of the default genres have names of their own.
    """
    if count_names is None:
        count_names = [GENRE_COUNTS.get(w, "no_of_" + re.sub(r"\W+", "_", w.strip().lower())) for w in wanted]
    joined = in_genres.select("show_id", "listed_in").join(directors, "show_id")
    g = fold("listed_in")
    counts = [F.count(F.when(g == w.rstrip(" ").lower(), F.lit(1))).alias(name)
              for w, name in zip(wanted, count_names, strict=True)]
    covered = F.count_distinct(g).alias("__covered")
    out = folded_group(joined, ["director"], [*counts, covered])
    return out.where(F.col("__covered") == len({w.rstrip(' ').lower() for w in wanted})).select(
        "director", *count_names)


def titles_added_per_year_type(stage: DataFrame) -> DataFrame:
    out = folded_group(stage, ["type"], [F.count(F.lit(1)).alias("n")],
                       plain=[F.year("date_added").alias("date_year")])
    return out.select("date_year", "type", "n")


def _type_is(name: str) -> Column:
    return fold("type") == name.lower()


def actor_title_counts(cast: DataFrame, stage: DataFrame) -> DataFrame:
    """Distinct titles, movies and series per actor.

    (actor, title) pairs are made distinct first, so the three counts are plain conditional
    counts in one aggregate instead of three distinct aggregates.
    """
    named = cast.where(fold("cast") != "")
    joined = named.join(stage.select("show_id", "type"), "show_id")
    per_title = joined.groupBy(fold("cast").alias("__k"), "show_id", "type").agg(F.min("cast").alias("actor"))
    out = per_title.groupBy("__k").agg(
        F.min("actor").alias("actor"),
        F.count(F.lit(1)).alias("no_of_titles"),
        F.count(F.when(_type_is("movie"), F.lit(1))).alias("no_of_movies"),
        F.count(F.when(_type_is("tv show"), F.lit(1))).alias("no_of_tvshows"))
    return out.drop("__k")


def genre_country_movie_counts(genres: DataFrame, countries: DataFrame, stage: DataFrame) -> DataFrame:
    movie_ids = movies(stage).select("show_id")
    joined = genres.join(movie_ids, "show_id").join(countries, "show_id")
    return folded_group(joined, ["listed_in", "country"], [F.count_distinct("show_id").alias("no_of_movies")])


def genre_movie_countries(genres: DataFrame, countries: DataFrame, stage: DataFrame,
                          genre: str = "Comedies") -> DataFrame:
    """Countries of every movie in one genre (whole-token match); repeated bridge rows repeat."""
    chosen = genres.where(folded_equals("listed_in", genre)).select("show_id")
    movie_ids = movies(stage).select("show_id")
    return chosen.join(movie_ids, "show_id").join(countries, "show_id").select("show_id", "country")


def top_country_for_genre(genre_countries: DataFrame) -> DataFrame:
    counts = folded_group(genre_countries, ["country"], [F.count_distinct("show_id").alias("no_of_movies")])
    return counts.orderBy(F.desc("no_of_movies"), F.asc("country")).limit(1)


def _directors_with_stage(directors: DataFrame, stage: DataFrame) -> DataFrame:
    return directors.join(stage.select("show_id", "type", "date_added"), "show_id")


def directors_with_both_types(directors: DataFrame, stage: DataFrame) -> DataFrame:
    joined = _directors_with_stage(directors, stage)
    out = folded_group(joined, ["director"], [F.count_distinct(fold("type")).alias("distinct_type")])
    return out.where(F.col("distinct_type") > 1).orderBy("distinct_type", "director")


def director_type_counts(directors: DataFrame, stage: DataFrame) -> DataFrame:
    joined = _directors_with_stage(directors, stage)
    per_title = joined.groupBy(fold("director").alias("__k"), "show_id", fold("type").alias("__t")).agg(
        F.min("director").alias("director"))
    out = per_title.groupBy("__k").agg(
        F.min("director").alias("director"),
        F.count_distinct("__t").alias("__types"),
        F.count(F.when(F.col("__t") == "movie", F.lit(1))).alias("no_of_movies"),
        F.count(F.when(F.col("__t") == "tv show", F.lit(1))).alias("no_of_tvshows"))
    return out.where(F.col("__types") > 1).select("director", "no_of_movies", "no_of_tvshows")


def director_year_counts(directors: DataFrame, stage: DataFrame) -> DataFrame:
    """Movies per director and year added."""
    joined = _directors_with_stage(directors, movies(stage))
    out = folded_group(joined, ["director"], [F.count(F.lit(1)).alias("no_of_movies")],
                       plain=[F.year("date_added").alias("date_year")])
    return out.select("director", "date_year", "no_of_movies")


def director_movies_by_year(directors: DataFrame, stage: DataFrame) -> DataFrame:
    """Movies per director and year added, largest counts first."""
    return director_year_counts(directors, stage).orderBy(F.desc("no_of_movies"), "director", "date_year")


def top_director_per_year(by_year: DataFrame) -> DataFrame:
    best = top_per_group(by_year, ["date_year"], [F.desc("no_of_movies"), F.asc("director")], 1, "rn")
    return (best.withColumn("rn", F.col("rn").cast("int"))
            .select("director", "date_year", "no_of_movies", "rn").orderBy(F.desc_nulls_last("date_year")))


def approx_distinct_directors_per_country(countries: DataFrame, directors: DataFrame,
                                          rsd: float = 0.01) -> DataFrame:
    named = directors.where(fold("director") != "")
    joined = countries.join(named, "show_id")
    return folded_group(joined, ["country"], [F.approx_count_distinct(fold("director"), rsd).alias("approx_directors")])


def director_collaboration_components(directors: DataFrame) -> DataFrame:
    """Connected components of co-direction: directors are linked when listed on the same title.

    Built on the director-title incidence (see ``operators.graph``), never on director pairs.
    """
    named = directors.where(fold("director") != "").select(
        fold("director").alias("director_key"), "show_id", "director")
    out = connected_components(named, "director_key", "show_id", "director")
    return out.select("director", "component", "component_size")


def director_reach(directors: DataFrame, jump: float = 0.15) -> DataFrame:
    """How central each director is among those who direct together; ``reach`` adds up to 1.

    It is the share of steps that an endless walk spends at a director. The walk goes from director
    to director over shared titles, and with chance ``jump`` to any director of the catalogue.
    """
    named = directors.where(fold("director") != "").select(fold("director").alias("director_key"), "show_id", "director")
    spellings = named.groupBy("director_key").agg(F.min("director").alias("director"))
    return (walk_shares(named, "director_key", "show_id", jump).join(spellings, "director_key")
            .select("director", F.col("share").alias("reach")))


def title_fuzzy_duplicates(titles: DataFrame) -> DataFrame:
    """Titles that probably name the same work under different spellings.

    Title, people and year decide what is the same work (see ``plans.titles.works``), so sequels and
    namesakes stay apart. Listed: every title of a work that has at least two spellings which the
    exact deduplication (case and trailing spaces) keeps apart, with the work's most common spelling
    and its number of titles.
    """
    rows = titles.select(F.col("show_id").alias("entry"), "type", "title", "director", "cast", "release_year").distinct()
    members = stored(rows.join(same_works(rows), "entry").where(F.col("title").isNotNull()).select(
        F.col("entry").alias("show_id"), "type", "title", "work"))
    spellings = members.groupBy("work", fold("title").alias("__t")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("title").alias("__spelling"))
    summary = spellings.groupBy("work").agg(
        F.count(F.lit(1)).alias("__variants"),
        F.sum("__n").alias("cluster_size"),
        F.min(F.struct((-F.col("__n")).alias("n"), F.col("__spelling").alias("s")))["s"].alias("cluster_title"))
    out = members.join(summary.where(F.col("__variants") >= 2), "work")
    return out.select("show_id", "type", "title", "cluster_title", "cluster_size").orderBy("cluster_title", "show_id")
