"""Shares of a walk against plain numpy repetition of its steps."""

from __future__ import annotations

import numpy as np
import pytest

from tidewell.jobs import titles as jobs
from tidewell.operators import centrality
from tidewell.operators.centrality import walk_shares
from tidewell.session import stored


def stepped_shares(rows, jump):
    """The walk's shares from its full table of chances, stepped until nothing changes."""
    groups, members = {}, sorted({m for m, _ in rows})
    for m, g in set(rows):
        groups.setdefault(g, []).append(members.index(m))
    chance = np.zeros((len(members), len(members)))
    for held in groups.values():
        for a in held:
            chance[a, [b for b in held if b != a]] += 1 / max(1, len(held) - 1)
    met = chance.sum(1, keepdims=True)
    chance = np.where(met > 0, (1 - jump) * chance / np.maximum(met, 1) + jump / len(members), 1 / len(members))
    share = np.full(len(members), 1 / len(members))
    for _ in range(2000):
        share = share @ chance
    return dict(zip(members, share))


@pytest.mark.parametrize("jump", [0.15, 0.5, 1.0])
def test_hub_chain_and_loners(spark, jump):
    rows = [("hub", f"t{i}") for i in range(40)] + [(f"m{i}", f"t{i}") for i in range(30)]
    rows += [("m1", "big"), ("m2", "big"), ("m3", "big"), ("x", "big"), ("x", "u"), ("y", "u"), ("y", "v"), ("z", "v")]
    rows += [("alone", "w"), ("also alone", "q"), ("m1", "big")]
    df = spark.createDataFrame([*rows, (None, "u"), ("x", None)], "m string, g string")
    found = {r.m: r.share for r in walk_shares(df, "m", "g", jump).collect()}
    assert found == pytest.approx(stepped_shares(rows, jump), rel=1e-5)


def test_nobody_meets(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "m string, g string")
    assert {r.m: r.share for r in walk_shares(df, "m", "g").collect()} == pytest.approx({"a": 0.5, "b": 0.5})
    assert walk_shares(df.where("false"), "m", "g").collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_director_reach(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.director.rstrip(" ").lower(), r.show_id) for r in jobs.title_directors(spark, data_dir).collect() if r.director.strip(" ")]
    found = {r.director.rstrip(" ").lower(): r.reach for r in jobs.director_reach(spark, data_dir).collect()}
    assert sum(found.values()) == pytest.approx(1, abs=1e-5)
    assert found == pytest.approx(stepped_shares(rows, 0.15), rel=1e-5)


def test_rounds_broadcast_nothing(spark, monkeypatch):
    plans = []

    def kept(df, *name):
        if "__target" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, *name)

    monkeypatch.setattr(centrality, "stored", kept)
    links = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2)], "person string, title long")
    shares = {r.person: r.share for r in centrality.walk_shares(links, "person", "title", jump=0.9).collect()}
    assert sum(shares.values()) == pytest.approx(1, abs=1e-4) and shares["b"] > shares["a"]
    assert plans and not any("Broadcast" in p for p in plans)
