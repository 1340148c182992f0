"""Corpus pipeline: from raw documents to packed training sequences.

Every stage takes all documents that the one before it kept. The first four return documents with
their columns unchanged, and the last one returns token pieces. ``run`` writes each stage's result
to the shared folder and continues from there, so a failed stage never repeats the ones before it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.decontamination import without_benchmark_items
from tidewell.llm.duplicates import near_duplicate_classes
from tidewell.llm.hotkeys import may_be_among
from tidewell.llm.jobs import GOOD_QUALITY, benchmark_items, held_out, token_pieces
from tidewell.llm.language import fit_language_model, language_of
from tidewell.llm.quality import fit_quality_model, quality_of
from tidewell.session import stored
from tidewell.sources.tables import read_table

UNSURE_LANGUAGE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language the model can't tell."""
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(language_of(F.col("text"), model)["score"] >= UNSURE_LANGUAGE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rates below the production threshold."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where(~held_out(F.col("doc_id")))
    model = fit_quality_model(docs, labels, metadata=["n_chars"])
    return docs.where(quality_of(F.col("text"), model, [F.col("n_chars")]) >= GOOD_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class.

    Different texts under one id are compared as documents of their own. Documents without an id
    can't be compared and stay.
    """
    # The id leads, so versions are ordered by id; the hash only tells texts of one id apart.
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**63 - 1)).cast("decimal(19,0)")
    version = (F.col("doc_id").cast("decimal(19,0)") * F.lit(Decimal(10**19)) + text_hash).cast("decimal(38,0)")
    classes = near_duplicate_classes(docs.select(version.alias("id"), "text"), "id")
    listed = stored(classes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("times")).where("id <> class_id OR times > 1"), "surplus")
    # Only ids are grouped. Of the documents, those that may be on the list move, and the others stay in place.
    known = may_be_among(docs.select(F.struct("*").alias("doc"), version.alias("version")), F.col("version"), listed, "id")
    moved = known.where("may_be_listed")
    kept = known.where("NOT may_be_listed").select("doc.*").unionByName(
        moved.join(listed.hint("shuffle_hash"), F.col("version") == F.col("id"), "left_anti").select("doc.*"))
    repeated = listed.where("id = class_id")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(moved.join(repeated, F.col("version") == F.col("id"), "left_semi")
                            .groupBy("version").agg(F.first("doc").alias("doc")).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_items(docs, benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return token_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    result = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stored(stage(spark, result, sf_dir), name.replace(" ", "-"))
    return result
