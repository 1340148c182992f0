"""Documents with nearly equal n-gram sets, against all pairs compared by brute force. All texts are made up."""

import random
import re

import pytest

from tidewell.llm import overlap
from tidewell.llm.overlap import linked_documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def ngrams(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1))))


def brute_force(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = {i: ngrams(t) for i, t in rows}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 90 * len(a | b):
                first, second = sorted((find(i), find(j)))
                root[second] = first
    return {i: (len(sets[i]), find(i)) for i in root}


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_sets", [3, 1024])
def test_components_match_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(overlap, "BLOCK_SETS", block_sets)
    rng = random.Random(6)

    def text(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    passage = text(60)  # shared by many documents that have little else in common
    texts = [f"{passage} {text(rng.randrange(5, 200))}" for _ in range(60)]
    for n in (9, 10, 11, 30, 150, 400):
        original = text(n)
        texts += [original, original, original.upper(), f"{original} end"]
        texts += [edited(rng, original, k) for k in (1, 1, 2, 3, n // 50, n // 50, n // 40) for _ in range(3)]
    step = text(300).split(" ")  # neighbours in this chain are similar, its ends are not
    texts += [" ".join(step[4 * i:4 * i + 200]) for i in range(20)]
    texts += [None, "", " \n\t", "one", "One", "one two", "two one", "a\x00b c", "a b c", "x " * 5000, "x x x", "é É é", "é é é"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = linked_documents(spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n string").repartition(4)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert linked_documents(empty).collect() == []
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d"), (3, None)], "doc_id long, text string")
    found = sorted(map(tuple, linked_documents(rows).collect()), key=str)
    assert found == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (None, 2, None)]
