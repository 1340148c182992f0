"""Corpus jobs over the tables of a data folder: one ``(spark, data_dir)`` function each.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Jobs on other rows take DataFrames. A quarter of the documents is held out: models never learn from them, so their
predictions show how well a model does on texts it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.archive import read_index, write_archive
from tidewell.llm.conversations import conversation_digests, repair_plans, repaired_conversations
from tidewell.llm.decontamination import contaminated, question_and_answer
from tidewell.llm.duplicates import near_duplicate_classes
from tidewell.llm.language import fit_language_model, language_of
from tidewell.llm.licenses import TemplateJoin, licenses_in, make_templates, word_frequencies
from tidewell.llm.manifest import build_manifest, folded, hashed_fields, prove
from tidewell.llm.neighbours import nearest_neighbours
from tidewell.llm.overlap import linked_documents
from tidewell.llm.packing import pack_documents
from tidewell.llm.quality import fit_quality_model, quality_of
from tidewell.llm.sharding import byte_balanced_shards
from tidewell.llm.urls import judge_urls
from tidewell.session import run_dir, stored
from tidewell.sources.tables import read_table

SHARDS = 24
GOOD_QUALITY = 0.7
QUERY_EVERY = 50
NEIGHBOURS = 5
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
UNWANTED_HOSTS = ("adult", "ads-", "bets", "casino", "pills", "porn", "spam-")


def held_out(key: Column) -> Column:
    """Whether a document belongs to the held-out quarter."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, and the decision at the production threshold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "n_chars"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))), metadata=["n_chars"])
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_of(F.col("text"), model, [F.col("n_chars")]).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in shards of equal bytes. The order follows the text, so equal texts stand together."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), F.octet_length(text).alias("bytes"))
    cut = byte_balanced_shards(narrow, F.col("bytes") + 8, ["text_crc32", "doc_id"], SHARDS)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by nearly equal sets of three-word runs."""
    return linked_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def token_pieces(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Packed pieces of all documents, with a checksum in place of the token ids."""
    name = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(documents, f"{name}.json", f"{name}.tiktoken").select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences."""
    return token_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in a new folder, and list the records read back from it."""
    folder = run_dir(spark, "page-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_index(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is wanted."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), URL_RULES, UNWANTED_HOSTS)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items as question and answer."""
    question, answer = question_and_answer(F.col("text"))
    return read_table(spark, data_dir, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contaminated(read_table(spark, data_dir, "documents", ["doc_id", "text"]), benchmark_items(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    templates = make_templates()
    join = TemplateJoin(templates, word_frequencies(docs, templates))
    found = docs.select("doc_id", licenses_in(F.col("text"), join).alias("f")).select("doc_id", "f.*")
    starts = F.col("places.start")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def verified_documents(documents: DataFrame) -> DataFrame:
    """Prove every document, and check the text that was ``received`` for it against the dataset's root.

    ``documents`` holds the columns of the table and ``received``. The digests are those of the
    original row, its group (its language), the dataset and the proof. ``folded_root`` follows from
    the received text; it equals the root exactly if that text is the original one.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    same = F.col("received").eqNullSafe(F.col("text"))
    narrow = documents.select("doc_id", "lang", hashed_fields([*fields, F.col("text")]).alias("leaf"),
                              F.when(~same, hashed_fields([*fields, F.col("received")])).alias("other_leaf"))
    manifest = build_manifest(narrow, F.col("leaf"), F.col("lang"), [F.col("doc_id")])
    return (prove(manifest)
            .select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof.siblings", ""), 256).alias("proof_sha256"),
                    folded(F.coalesce("row.other_leaf", "leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def conversation_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text of all ``conversations`` (``conv_id``).

    Those without any of the ``rows`` have no fault and nothing to repair.
    """
    plans = stored(repair_plans(rows), "repair-plans")
    digests = conversation_digests(repaired_conversations(rows, plans)).withColumnRenamed("conv_id", "repaired")
    known = plans.withColumnRenamed("conv_id", "planned")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.join(known, F.col("conv_id").eqNullSafe(F.col("planned")) & F.col("edits").isNotNull(), "left")
            .join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")) & F.col("sha256").isNotNull(), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
                    F.coalesce("edits", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
