"""Benchmark search, licence scan, URL filter and neighbour search against plain versions."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.test_words import plain_words
from tidewell.llm import jobs
from tidewell.llm.decontamination import benchmark_indexes, build_index, contaminated, question_and_answer, search, without_benchmark_items
from tidewell.llm.licenses import CONTAINMENT, NOTICES, PHRASES, TemplateJoin, licenses_in, make_templates
from tidewell.llm.neighbours import nearest_neighbours
from tidewell.llm.passages import known_spans, passage_terms
from tidewell.llm.urls import judge_urls
from tidewell.llm.words import hash_words, text_blocks

ITEMS = "item_id long, question string, answer string"


def test_benchmark_leaks_of_a_table(spark, sf001):
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, sf001).collect()}
    items = [(r.item_id, " ".join(plain_words(r.text))) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    docs = [(r.doc_id, " " + " ".join(plain_words(r.text)) + " ") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert found == {(d, i) for d, text in docs for i, item in items if f" {item} " in text} != set()


def test_both_parts_of_an_item_must_occur(spark):
    question = "which of these rivers runs through the largest city of the northern province"
    items = spark.createDataFrame([(1, question, "the silver river"), (2, None, None), (3, "...", "")], ITEMS)
    filler = " ".join(f"word{i}" for i in range(500))
    docs = spark.createDataFrame([
        (1, f"{filler} {question.upper()}? The silver river. {filler}"), (2, f"{filler} {question}"),
        (3, f"{filler} the silver river"), (4, None), (5, ""), (6, filler)], "doc_id long, text string").withColumn("score", F.lit(0))
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()] == [(1, 1)]
    assert sorted(r.doc_id for r in without_benchmark_items(docs, items).collect()) == [2, 3, 4, 5, 6]
    assert contaminated(docs, items.where("false")).count() == 0 and build_index([]).items == []


def test_items_with_a_changed_word_or_without_a_short_end_are_found(spark):
    # Made-up items: a short end, a short start, two parts of six to sixteen words, one sentence.
    texts = ["Which of these rivers runs through the largest city of the northern province in late spring? The silver river.",
             "Look closely. Seven grey herons crossed a frozen lake while both old fishermen counted nets beside their hut.",
             "Why did the baker close his shop before noon on market day? Because all flour was sold to travelling soldiers.",
             "Every lantern along this quay burns whale oil from barrels that arrive each autumn on northern ships"]
    question, answer = question_and_answer(F.col("text"))
    items = (spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
             .select("item_id", question.alias("question"), answer.alias("answer")))
    filler = " ".join(f"word{i}" for i in range(200))
    leaks = [(i, " ".join([*words[:at], "changed", *words[at + 1:]])) for i, t in enumerate(texts)
             for words in [t.split()] for at in range(len(words))]
    leaks.append((0, texts[0].partition("?")[0]))
    docs = spark.createDataFrame([(n, f"{filler} {t} {filler}") for n, (_, t) in enumerate(leaks)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(n, i) for n, (i, _) in enumerate(leaks)}
    scattered = " ".join(f"{w} {filler}" for w in texts[2].partition("?")[2].split())
    apart = spark.createDataFrame([(1, f"{texts[2].partition('?')[0]} {filler} {scattered}")], "doc_id long, text string")
    assert contaminated(apart, items).count() == 0


def test_equal_shares_of_changed_words_count_alike_at_any_length(spark):
    # Made-up items of 10 to 40 words; a fifth of the words is changed in one text and half in another.
    lengths = range(10, 41, 5)
    words = {n: [f"item{n}word{i}" for i in range(n)] for n in lengths}
    items = spark.createDataFrame([(n, " ".join(w), None) for n, w in words.items()], ITEMS)
    docs = spark.createDataFrame([(f"{n}-{every}", " ".join("new" if i % every == 1 else w for i, w in enumerate(words[n])))
                                  for n in lengths for every in (2, 5)], "doc_id string, text string")
    assert {r.doc_id for r in contaminated(docs, items).collect()} == {f"{n}-5" for n in lengths}


def test_search_finds_what_scoring_every_item_finds(spark, sf001):
    items = [tuple(r) for r in jobs.benchmark_items(spark, sf001).collect()]
    index = build_index(items)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()] + [" ".join(q for _, q, _ in items)]
    matrix = np.zeros((len(index.items), len(index.vocabulary)))
    for term in range(len(index.vocabulary)):
        own = slice(index.term_first[term], index.term_first[term + 1])
        matrix[index.posting[own], term] = index.impact[own]
    for block in text_blocks(pa.array(texts)):
        spans, _, _ = known_spans(hash_words(block), index.vocabulary, index.span)
        expected = {}
        for i in range(len(spans.span)):
            scores = matrix[:, passage_terms(spans, i)].sum(1)
            for item in np.flatnonzero(scores >= 0.3):
                key = (int(spans.row[i]), int(item))
                expected[key] = max(expected.get(key, 0), scores[item])
        found = search(index, spans, 0.3)
        assert expected and found.keys() >= expected.keys() and all(expected.get(k, 0.3) == pytest.approx(v, abs=1e-3) for k, v in found.items())


def test_impacts_do_not_depend_on_how_items_are_split(spark, sf001):
    items = jobs.benchmark_items(spark, sf001).unionByName(spark.createDataFrame([(-1, None, "?")], ITEMS))

    def impacts(size):
        return {(i.items[item], int(i.vocabulary.hashes[term])): float(impact) for i in benchmark_indexes(items, size)
                for term in range(len(i.vocabulary)) for item, impact in
                zip(i.posting[i.term_first[term]:i.term_first[term + 1]], i.impact[i.term_first[term]:i.term_first[term + 1]])}

    whole, split = impacts(10000), impacts(60)
    assert whole.keys() == split.keys() and all(abs(whole[k] - split[k]) < 1e-6 for k in whole)


def test_license_places_and_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "MIT license, mit License; CC by"), (-4, "mit. " * 3 + "license"),
                                 (-5, "x " * 90 + next(iter(k for k, v in NOTICES.items() if v == "bsd")))], "doc_id long, text string")
    join = TemplateJoin(make_templates(), {})
    rows = docs.select("doc_id", "text").union(odd).select("*", licenses_in(F.col("text"), join).alias("f")).collect()
    for r in rows:
        words = plain_words(r.text)
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert r.f.n_words == len(words) and [tuple(p) for p in r.f.places] == places
        for text, label in NOTICES.items():
            if " ".join(plain_words(text)) in " ".join(words):
                assert label in r.f.labels
    found = {r.doc_id: r.f.labels for r in rows}
    assert found[-3] == ["cc-by", "mit"] and found[-4] == ["mit"] and found[-5] == ["bsd"] and found[-1] == []


def words_shared_in_order(a, b):
    longest = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, longest[j] = longest[j], before + 1 if x == y else max(longest[j], longest[j - 1])
    return longest[-1]


def test_notices_equal_comparing_every_run_of_words():
    """Notices with changed, missing, added and shuffled words, made up for the test."""
    rng = np.random.default_rng(3)
    texts = ["The book by Ann was licensed under old rules. Its cc list held 4 names, 0 letters and an nc stamp."]
    for notice in NOTICES:
        words = plain_words(notice)
        for changed in range(6):
            new = words.copy()
            for i in rng.integers(0, len(words), changed):
                new[i:i + 1] = [["other"], [], [new[i % len(new)], "the"]][rng.integers(0, 3)]
            texts.append(" ".join([*["of", "the", "software"] * changed, *new, "and", "conditions"]))
        texts.append(" ".join(rng.permutation(words)))
    longer = {**NOTICES, " ".join(f"word{i} the software" for i in range(60)): "long"}
    for notices in (NOTICES, longer):
        found = [r["found"] for _, r in TemplateJoin(make_templates({}, notices), {}).scan(pa.array(texts))]
        for text, got in zip(texts, found, strict=True):
            words, expected = plain_words(text), {}
            for k, notice in enumerate(map(plain_words, notices)):
                share = max(words_shared_in_order(words[i:i + len(notice)], notice) for i in range(len(words))) / len(notice)
                if share >= CONTAINMENT - 1e-9:
                    expected[k] = share
            assert got == pytest.approx(expected)
    assert found[0] == {} and sum(map(bool, found)) > len(NOTICES)


def test_url_rules_and_models(spark):
    good = [(i, f"https://news{i % 7}.example.net/story/{i}") for i in range(300)]
    bad = [(1000 + i, f"http://casino{i % 5}.example.net/win/{i}") for i in range(100)]
    odd = [(1, "https://A.Example.ORG/es/x?y"), (2, "https://example.org?x"), (3, None), (4, "no url"),
           (5, "http://notexample.org/es/"), (6, "http://casinos.example.net/win/7"), (6, "http://casinos.example.net/win/7")]
    pages = spark.createDataFrame(good[10:] + bad + odd, "page_id long, url string").withColumn("score", F.lit("clash"))
    rows = judge_urls(pages, {"org/": "allow", "example.org/es/": "block"}, ["casino"]).collect()
    assert len(rows) == pages.count()
    found = {r.page_id: r for r in rows}
    assert [tuple(found[i])[1:4] for i in (1, 2, 3, 5)] == [
        ("a.example.org", "/es/x", "example.org/es/"), ("example.org", "", None), ("", "", None), ("notexample.org", "/es/", "org/")]
    assert [found[i].verdict for i in (1, 3, 4, 5, 6)] == ["block", "allow", "allow", "allow", "block"]
    assert all(found[i].verdict == "allow" for i, _ in good[10:]) and all(found[i].verdict == "block" for i, _ in bad)
    assert judge_urls(pages.where("false"), {"org/": "allow"}, ["casino"]).count() == 0
    assert all(re.fullmatch("allow|block", r.verdict) for r in rows)


def test_unlisted_hosts_are_judged_and_not_learned_as_good(spark):
    # All hosts are made up. "cas1no" holds no unwanted term, and no rule vouches for it.
    urls = [f"https://news{i % 7}.example.{('org', 'net')[i % 2]}/story/{i}" for i in range(300)]
    urls += [f"http://{name}{i % 5}.example.net/win/{i}" for name in ("casino", "cas1no") for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, {"org/": "allow"}, ["casino"]).collect():
        assert r.verdict == ("allow" if r.host.startswith("news") else "block")
    for r in judge_urls(pages, {}, ["casino"]).collect():
        assert r.verdict == ("block" if r.host.startswith("casino") else "allow")


def test_all_kinds_of_unwanted_hosts_are_blocked(spark, sf01):
    unwanted = F.col("host").rlike("adult-x|ads-track|casino-win|cheap-pills|free-bets|spam-farm")
    judged = jobs.url_verdicts(spark, sf01).where(F.col("rule").isNull() & (F.col("host") != ""))
    assert {tuple(r) for r in judged.select(unwanted, "verdict").distinct().collect()} == {(True, "block"), (False, "allow")}


def exact_neighbours(rows, k=5, every=50):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = np.round(unit @ unit[q], 12)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), score[i]) for i in order]
    return out


def test_neighbour_recall_and_exact_scores(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    exact = exact_neighbours(rows)
    vectors = dict(rows)
    found = {}
    for r in jobs.neighbours(spark, sf01).orderBy("query_id", "rank").collect():
        a, b = (np.array(vectors[i], float) for i in (r.query_id, r.vec_id))
        assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.keys() == exact.keys() and all(len(v) == 5 for v in found.values())
    assert np.mean([i in found[q] for q, best in exact.items() for i, _ in best]) >= 0.9


def test_neighbours_of_equal_and_odd_vectors(spark):
    same = [(i, [1.0, 2.0]) for i in range(40)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [1.0, None]), (103, [float("nan"), 1.0]), (104, [1.0]), (105, [float("inf"), 1.0]), (106, [2.0, 1.0])]
    vectors = spark.createDataFrame(same + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1)).withColumn("id", F.lit(1))
    rows = nearest_neighbours(vectors, vectors.where("vec_id in (3, 100, 101)"), 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(3, 1, 0), (3, 2, 1), (3, 3, 2), (3, 4, 4), (3, 5, 5)]
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_ties_go_to_the_smallest_ids(spark):
    rows = [(i, [float(i % 7 + 1) * x for x in (1.0, 2.0, 3.0)] + [0.0]) for i in range(300, 0, -1)]
    rows = [(i, [x * (1 + i) for x in v]) for i, v in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id in (2, 200)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(2, i) for i in (1, 3, 4, 5, 6)] + [(200, i) for i in (1, 2, 3, 4, 5)]


def test_few_vectors_far_apart_are_all_found(spark):
    rows = [(i, [float(j == i % 4) * (1 if i < 4 else -1) for j in range(4)]) for i in range(5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0"), 5, probes=1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 0.0), (2, 0.0), (3, 0.0), (4, -1.0)]
