"""Block-wise pair co-occurrence against a brute-force count over small made-up incidences."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tidewell.operators.cooccurrence import pair_cooccurrence


def brute_force(rows, min_groups):
    members = {}
    for g, m in rows:
        if g is not None and m is not None:
            members.setdefault(g, set()).add(m)
    counts = Counter()
    for held in members.values():
        for a, b in itertools.combinations(sorted(held), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_groups}


def made_up_rows(seed):
    rng = random.Random(seed)
    rows = []
    # One hot group holding most members, many small groups, repeats and nulls.
    rows += [(0, m) for m in range(-5, 40)] * 2
    for g in range(1, 300):
        rows += [(g, rng.randrange(-5, 40)) for _ in range(rng.randrange(0, 6))]
    rows += [(None, 1), (None, 2), (7, None), (8, None), (9, 3), (9, 3)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_size,min_groups", [(256, 1), (4, 1), (3, 4), (7, 10)])
def test_matches_brute_force(spark, block_size, min_groups):
    rows = made_up_rows(block_size * 31 + min_groups)
    df = spark.createDataFrame(rows, "g long, m long").repartition(5)
    got = {(r.item_a, r.item_b): r.together
           for r in pair_cooccurrence(df, "g", "m", min_groups, block_size=block_size).collect()}
    assert got == brute_force(rows, min_groups)


def test_no_frequent_members(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "g long, m long")
    assert pair_cooccurrence(df, "g", "m", 5).count() == 0


def test_small_batches_keep_groups_whole(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = made_up_rows(3)
        df = spark.createDataFrame(rows, "g long, m long")
        got = {(r.item_a, r.item_b): r.together
               for r in pair_cooccurrence(df, "g", "m", 1, block_size=5).collect()}
        assert got == brute_force(rows, 1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_small_groups_are_not_copied_to_every_block(spark):
    # With a block for every member, the copies would be nine million rows.
    df = spark.range(3000).selectExpr("id div 2 AS g", "id AS m")
    got = pair_cooccurrence(df, "g", "m", 1, block_size=1)
    assert sorted(tuple(r) for r in got.collect()) == [(m, m + 1, 1) for m in range(0, 3000, 2)]
