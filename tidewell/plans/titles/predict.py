"""Predict the production countries of titles whose country is missing.

A multinomial Naive Bayes model learns from titles that list their countries. Each
title becomes a bag of tokens: its directors, cast members and genres as whole names, and the
words of its description. A title listing several countries contributes one training row per
country. The model is how often each token occurs with each country, so every name keeps counts of
its own, however large the catalogue grows. Most tokens of a title are common words and genres, known
with every country. Their counts are few and go along to the titles. Only rare tokens, mostly names,
are joined to a table of counts, one row each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import fold
from tidewell.session import stored

# From trusting every name to trusting only how common a country is.
SMOOTHINGS = (0.01, 1.0, 1e4)
# Counts of common tokens, over all countries, that go along to the titles. More make no other result.
COMMON_COUNTS = 100_000


def _names(col: str, prefix: str) -> Column:
    parts = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda t: F.lower(F.trim(t)))
    return F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(prefix), t))


def title_tokens(titles: DataFrame) -> DataFrame:
    """``(show_id, country, tokens)``: name tokens of directors, cast and genres, and description words.

    Repeated deliveries of a title count once.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col("description"), F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda t: t != "")
    tokens = F.concat(_names("director", "director="), _names("cast", "cast="), _names("listed_in", "genre="),
                      F.transform(words, lambda t: F.concat(F.lit("word="), t)))
    once = titles.select("show_id", "country", "director", "cast", "listed_in", "description").distinct()
    return once.select("show_id", "country", tokens.alias("tokens"))


def training_rows(tokens: DataFrame) -> DataFrame:
    """One row per title and listed country (folded), for titles with a country."""
    labelled = tokens.where(F.col("country").isNotNull()).select(
        "show_id", "tokens", F.explode(F.split("country", ",")).alias("country_label"))
    return labelled.select("show_id", "tokens", fold(F.trim("country_label")).alias("country_label")).where(
        F.col("country_label") != "")


@dataclass
class CountryModel:
    """How often each token occurs with each country.

    ``common`` holds the common tokens and ``common_counts`` their counts, one row per country.
    ``rare`` has one row per other token, with the places of its countries in ``countries`` and
    its counts there. ``countries`` holds name, titles and tokens of each country in order of name,
    and ``vocabulary`` the number of distinct tokens.
    """

    common: list[str]
    common_counts: np.ndarray
    rare: DataFrame
    countries: list[tuple[str, int, int]]
    vocabulary: int
    smoothing: float = SMOOTHINGS[0]


def count_tokens(train: DataFrame) -> CountryModel:
    """Count tokens per country. The driver receives two numbers per country and the counts of common tokens."""
    countries = [tuple(c) for c in train.groupBy("country_label").agg(F.count(F.lit(1)), F.sum(F.size("tokens")))
                 .orderBy("country_label").collect()]
    places = train.sparkSession.createDataFrame([(c[0], i) for i, c in enumerate(countries)], "country_label string, place int")
    counts = (train.select("country_label", F.explode("tokens").alias("token"))
              .groupBy("token", "country_label").agg(F.count(F.lit(1)).alias("n"))
              .join(F.broadcast(places), "country_label"))
    by_token = stored(counts.groupBy("token").agg(F.sum("n").alias("total"), F.collect_list(F.struct("place", "n")).alias("seen"))
                      .select("token", "total", F.col("seen.place").alias("places"), F.col("seen.n").alias("counts")), "country-tokens")
    # So many occurrences each that no more than COMMON_COUNTS / countries tokens can have them.
    is_common = F.col("total") * COMMON_COUNTS > sum(c[2] for c in countries) * len(countries)
    common = by_token.where(is_common).collect()
    common_counts = np.zeros((len(countries), len(common)))
    for i, token in enumerate(common):
        common_counts[token.places, i] = token.counts
    return CountryModel([t.token for t in common], common_counts, by_token.where(~is_common).drop("total"), countries,
                        max(by_token.count(), 1))


def fit_country_model(train: DataFrame) -> CountryModel:
    """Model of all training rows, with the smoothing that predicts a fifth of them best from the rest."""
    held = _one_in(5, "smoothing")
    hits = {r.smoothing: r["count"] for r in
            _hits(count_tokens(train.where(~held)), train.where(held), SMOOTHINGS).groupBy("smoothing").count().collect()}
    return replace(count_tokens(train), smoothing=max(SMOOTHINGS, key=lambda s: hits.get(s, 0)))


def _one_in(parts: int, purpose: str) -> Column:
    return F.pmod(F.xxhash64("show_id", F.lit(purpose)), F.lit(parts)) == 0


def _hits(model: CountryModel, labelled: DataFrame, smoothings: Sequence[float]) -> DataFrame:
    """Titles whose most probable country is one of those listed, for each smoothing."""
    best = _ranked(model, labelled.select("show_id", "tokens").distinct(), 1, smoothings)
    listed = labelled.select("show_id", F.col("country_label").alias("country"))
    return best.join(listed.hint("merge"), ["show_id", "country"], "left_semi")


def top_countries(model: CountryModel, tokens: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most probable countries per title: ``(show_id, rank, country, probability)``.

    Tokens that the model has never seen say nothing. Ties go to the smaller country name.
    """
    return _ranked(model, tokens, k, [model.smoothing]).drop("smoothing")


def _ranked(model: CountryModel, tokens: DataFrame, k: int, smoothings: Sequence[float]) -> DataFrame:
    """:func:`top_countries` for each of ``smoothings``, which share all joins."""
    common = tokens.sparkSession.createDataFrame([(t,) for t in model.common], "token string")
    # A merge join, since Spark would build a short table of names on the driver to broadcast it.
    rare = (tokens.select("show_id", F.explode("tokens").alias("token")).join(F.broadcast(common), "token", "left_anti")
            .join(model.rare.hint("merge"), "token").select("show_id", "places", "counts"))
    titles = (tokens.select("show_id", "tokens").unionByName(rare, allowMissingColumns=True).groupBy("show_id")
              .agg(F.flatten(F.collect_list("tokens")).alias("tokens"), F.flatten(F.collect_list("places")).alias("places"),
                   F.flatten(F.collect_list("counts")).alias("counts"), F.count("places").alias("rare")))
    kind = tokens.schema["show_id"].dataType.simpleString()
    return titles.mapInArrow(_ranking(model, k, smoothings),
                             f"show_id {kind}, smoothing double, rank int, country string, probability double")


def _ranking(model: CountryModel, k: int, smoothings: Sequence[float]):
    """Function that ranks the countries of titles, given their tokens and the counts of their rare ones."""
    common, common_counts, vocabulary = pa.array(model.common, pa.string()), model.common_counts, model.vocabulary
    names = pa.array([c[0] for c in model.countries], pa.string())
    titles, of_country = (np.array([c[i] for c in model.countries], dtype=float) for i in (1, 2))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [np.log(common_counts / s + 1) for s in smoothings]
        for batch in batches:
            n = batch.num_rows
            token = pc.index_in(batch["tokens"].flatten(), value_set=common).fill_null(-1).to_numpy(zero_copy_only=False)
            title = np.repeat(np.arange(n), batch["tokens"].value_lengths())[token >= 0]
            token = token[token >= 0]
            known = np.bincount(title, minlength=n) + batch["rare"].to_numpy()
            cell = np.repeat(np.arange(n), batch["places"].value_lengths()) * len(names) + batch["places"].flatten().to_numpy()
            counts = batch["counts"].flatten().to_numpy()
            for s, weight in zip(smoothings, weights):
                sums = np.bincount(cell, np.log(counts / s + 1), n * len(names)).astype(float).reshape(n, len(names))
                for place, of_token in enumerate(weight):
                    sums[:, place] += np.bincount(title, of_token[token], n)
                loss = known[:, None] * np.log(of_country / s + vocabulary) - np.log(titles) - sums
                # Rounded, since sums of the same weights differ in their last digits by order.
                best = np.argsort(np.round(loss, 9), axis=1, kind="stable")[:, :k]
                likelihood = np.exp(loss.min(axis=1, keepdims=True, initial=np.inf) - loss)
                probability = np.take_along_axis(likelihood / likelihood.sum(axis=1, keepdims=True), best, axis=1)
                ranks = best.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["show_id"].take(pa.array(np.repeat(np.arange(n), ranks))), pa.array(np.full(n * ranks, float(s))),
                     pa.array(np.tile(np.arange(1, ranks + 1, dtype=np.int32), n)), names.take(pa.array(best.ravel())),
                     pa.array(probability.ravel())], ["show_id", "smoothing", "rank", "country", "probability"])

    return rank


def title_country_predictor(titles: DataFrame, k: int = 3) -> DataFrame:
    """Top-``k`` predicted countries for every title without a country."""
    tokens = stored(title_tokens(titles), "title-tokens")
    model = fit_country_model(training_rows(tokens))
    return top_countries(model, tokens.where(F.col("country").isNull()), k)


def evaluate_country_predictor(titles: DataFrame, test_fraction_mod: int = 5) -> DataFrame:
    """Held-out check: train on titles whose id hash is not 0 mod ``test_fraction_mod``, test on the rest.

    One row: test titles, the share whose top prediction is one of their listed countries, and
    the same share for always predicting the most common training country.
    """
    tokens = stored(title_tokens(titles), "title-tokens")
    rows = training_rows(tokens)
    held = F.pmod(F.xxhash64("show_id"), F.lit(test_fraction_mod)) == 0
    truth = rows.where(held).select("show_id", F.col("country_label").alias("truth"))
    model = fit_country_model(rows.where(~held))
    hits = _hits(model, rows.where(held), [model.smoothing])
    common = (rows.where(~held).groupBy("country_label").count()
              .orderBy(F.desc("count"), "country_label").limit(1).select(F.col("country_label").alias("truth")))
    baseline_hits = truth.join(common, "truth", "left_semi").select("show_id").distinct()
    n = truth.select("show_id").distinct().count()
    return titles.sparkSession.createDataFrame(
        [(n, hits.count() / max(n, 1), baseline_hits.count() / max(n, 1))],
        "test_titles long, top1_hit_rate double, baseline_hit_rate double")
