"""Recommendations where a few people are on very many titles, against all pairs. All names are made up."""

from __future__ import annotations

import random

from tidewell.plans.titles.recommend import title_recommendations
from tidewell.sources.tables import TITLES_SCHEMA


def brute_force(casts, k):
    sets = {t: {n.rstrip(" ").lower() for n in names if n.strip()} for t, names in casts.items()}
    found = {}
    for t, own in sets.items():
        scores = sorted((-len(own & other) / len(own | other), u) for u, other in sets.items() if u != t and own & other)
        for place, (score, u) in enumerate(scores[:k], 1):
            found[t, place] = (u, -score)
    return found


def test_busy_people_and_long_series(spark):
    rng = random.Random(8)
    casts = {f"s{i}": [f"P{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(0, 7))] for i in range(200)}
    for i in range(0, 200, 3):
        casts[f"s{i}"].append("Ubiquitous Star")
    regulars = [f"Regular {i}" for i in range(18)]
    for i in range(30):  # a series whose whole cast returns, with a guest in every other part
        casts[f"t{i}"] = regulars + ([f"Guest {i}"] if i % 2 else ["UBIQUITOUS star "])
    for i, name in enumerate(regulars):
        for j in range(12):  # and everyone has many small titles
            casts[f"u{i}-{j}"] = [name]
    rows = [tuple({"show_id": t, "type": "Movie", "title": t, "cast": ", ".join(names) or None}.get(f.name) for f in TITLES_SCHEMA.fields)
            for t, names in casts.items()]
    found = title_recommendations(spark.createDataFrame(rows, TITLES_SCHEMA)).collect()
    expected = brute_force(casts, 10)
    assert {(r.show_id, r.position): r.similar_show_id for r in found} == {key: u for key, (u, _) in expected.items()}
    assert all(abs(r.score - expected[r.show_id, r.position][1]) < 1e-12 for r in found)
    assert title_recommendations(spark.createDataFrame([], TITLES_SCHEMA)).collect() == []
