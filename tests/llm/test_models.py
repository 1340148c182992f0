"""Language and quality models: held-out accuracy and odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tidewell.llm import jobs
from tidewell.llm.language import fit_language_model, language_of
from tidewell.llm.quality import fit_quality_model, quality_of

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "xe", "qy"], "cc": ["ñé", "ßü", "öç"]}


def made_up_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_language_of_unseen_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(made_up_text(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(80)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("12 34", "bb"), ("kalomi", None)], "text string, lang string"))
    asked = [(made_up_text(rng, lang, n), lang) for lang in SYLLABLES for n in (5, 400)]
    odd = [(None, "und"), ("", "und"), ("123 -- !", "und")]
    frame = spark.createDataFrame(asked + odd, "text string, expected string").withColumn("score", F.lit("clash"))
    for row in frame.withColumn("found", language_of(F.col("text"), model)).collect():
        assert row.found.lang == row.expected
        assert 0 <= row.found.score <= 1 and (row.found.score == 0) == (row.expected == "und")


def test_language_without_labels_is_unknown(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    row = spark.createDataFrame([("some words",)], "text string").select(language_of(F.col("text"), model).alias("f")).first()
    assert (row.f.lang, row.f.score) == ("und", 0.0)


def test_quality_of_unseen_and_odd_texts(spark):
    rng = random.Random(2)
    good = [made_up_text(rng, "aa", rng.randint(20, 90)) + "." for _ in range(150)]
    bad = [" ".join(w + "###" for w in made_up_text(rng, "aa", 40).split()) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(good + bad)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels, metadata=["n_chars"])
    scored = docs.where("doc_id % 3 = 0").select("doc_id", quality_of(F.col("text"), model, [F.col("n_chars")]).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id < 150) for r in scored)
    odd = spark.createDataFrame([(None, None), ("", 0), ("word " * 50000, None)], "text string, n long")
    assert all(0 <= r.s <= 1 for r in odd.select(quality_of(F.col("text"), model, [F.col("n")]).alias("s")).collect())


def test_quality_without_labels_scores_all_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert len({r.s for r in docs.select(quality_of(F.col("text"), model).alias("s")).collect()}) == 1


@pytest.mark.parametrize("job, truth, least", [("languages", "documents", 0.98), ("quality_scores", "labels", 0.97)])
def test_held_out_accuracy(spark, sf01, job, truth, least):
    found = getattr(jobs, job)(spark, sf01).where("held_out")
    rows = found.join(spark.read.parquet(f"{sf01}/{truth}.parquet"), "doc_id")
    right = F.col("lang_pred") == F.col("lang") if truth == "documents" else F.col("predicted") == F.col("quality")
    assert rows.agg(F.avg(right.cast("int"))).first()[0] >= least


@pytest.mark.parametrize("job", ["languages", "quality_scores"])
def test_every_odd_document_has_a_row(spark, odd, job):
    assert getattr(jobs, job)(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
