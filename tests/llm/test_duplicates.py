"""Near-duplicate classes against all pairs compared by brute force. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.test_words import plain_words
from tidewell.llm.duplicates import near_duplicate_classes, shingle_counts, signatures
from tidewell.llm.words import text_blocks


def shingles(text: str | None) -> Counter:
    words = plain_words(text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def jaccard(a: Counter, b: Counter) -> float:
    common = sum((a & b).values())
    return common / max(sum(a.values()) + sum(b.values()) - common, 1)


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, t, shingles(t)) for i, t in rows]
    for n, (i, t, s) in enumerate(sets):
        for j, u, v in sets[:n]:
            if t is not None and u is not None and (t == u or jaccard(s, v) >= 0.8):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in root}


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_estimate_weighted_similarity():
    shared = " ".join(f"w{i}" for i in range(200))
    texts = [shared + " x" * 60, shared + " x" * 20, shared, "", " ".join(f"w{i}" for i in range(40, 240))]
    block = next(text_blocks(pa.array(texts)))
    times = signatures(*shingle_counts(block), block.rows, 4000)
    assert np.isinf(times[3]).all()
    for i in (0, 1, 2, 4):
        for j in (0, 1, 2, 4):
            assert abs((times[i] == times[j]).mean() - jaccard(shingles(texts[i]), shingles(texts[j]))) < 0.03


def test_classes_match_brute_force(spark):
    rng = random.Random(4)
    rows, base = [], []
    for _ in range(30):
        base.append(" ".join(f"t{rng.randrange(5000)}" for _ in range(rng.randint(60, 300))))
    chain = base[0]
    for text in base:
        rows += [text, text, edited(rng, text, 1), edited(rng, text, 30)]
    for _ in range(12):  # every link of a chain is close to the next one, its ends are far apart
        chain = edited(rng, chain, 1)
        rows.append(chain)
    rows += [None, None, "", "", "...", "one two", "One, two!", "word " * 3000]
    rng.shuffle(rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "1 as class_id", "2 as id")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == brute_force(list(enumerate(rows)))


def test_large_group_of_near_copies(spark):
    rng = random.Random(5)
    text = " ".join(f"t{i}" for i in range(150))
    rows = [(i, edited(rng, text, 1 + i % 4)) for i in range(400)] + [(1000 + i, f"alone {i} " * (i % 5 + 3)) for i in range(50)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
