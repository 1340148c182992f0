"""Director components checked against a plain union-find over the same bridge rows, and forest
roots against walking up the parent links."""

from __future__ import annotations

import os

import pytest

from tidewell.jobs import titles as jobs
from tidewell.operators.graph import connected_components, forest_roots


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for member, group in rows:
        find(member)
        by_group.setdefault(group, []).append(member)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {m: find(m) for m in parent}


def test_chain_and_star(spark):
    rows = [("a", "t1", "A"), ("b", "t1", "B"), ("b", "t2", "B"), ("c", "t2", "C"), ("c", "t3", "C"),
            ("d", "t3", "D"), ("e", "t4", "E"), ("f", "t5", "F"), ("f", "t5", "F"), ("g", "t5", "g")]
    df = spark.createDataFrame(rows, "k string, show string, name string")
    got = {r.k: (r.component, r.component_size) for r in connected_components(df, "k", "show", "name").collect()}
    assert got == {"a": ("A", 4), "b": ("A", 4), "c": ("A", 4), "d": ("A", 4), "e": ("E", 1),
                   "f": ("F", 2), "g": ("F", 2)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from tidewell.plans import titles as plan
    bridge = plan.title_directors(spark.read.parquet(os.path.join(data_dir, "titles.parquet"))).collect()
    named = [(r.director.rstrip(" ").lower(), r.show_id, r.director) for r in bridge if r.director.rstrip(" ") != ""]
    label = {}
    for k, _, name in named:
        label[k] = min(label.get(k, name), name)
    roots = _union_find([(k, g) for k, g, _ in named])
    comp_label, comp_size = {}, {}
    for k, root in roots.items():
        comp_label[root] = min(comp_label.get(root, label[k]), label[k])
        comp_size[root] = comp_size.get(root, 0) + 1
    expected = sorted((label[k], comp_label[r], comp_size[r]) for k, r in roots.items())
    got = sorted(tuple(r) for r in jobs.director_collaboration_components(spark, data_dir).collect())
    assert got == expected
    assert any(size > 1 for _, _, size in got)


def _walk_up(parents):
    roots = {}
    for node in parents:
        x = node
        while parents[x] is not None:
            x = parents[x]
        roots[node] = x
    return roots


def test_forest_roots_match_walking_up(spark):
    # A long chain, a wide star, a chain hanging off a star, a lone root and a string key.
    parents = {i: i + 1 for i in range(1, 40)}
    parents[40] = None
    parents.update({100 + i: 100 for i in range(1, 30)})
    parents[100] = None
    parents.update({200: 101, 201: 200, 202: 201})
    parents[300] = None
    df = spark.createDataFrame([(str(k), None if v is None else str(v)) for k, v in parents.items()],
                               "node string, up string")
    got = {r.node: r.root for r in forest_roots(df, "node", "up").collect()}
    assert got == {str(k): str(v) for k, v in _walk_up(parents).items()}


def test_forest_roots_reject_a_cycle(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "node string, up string")
    with pytest.raises(ValueError):
        forest_roots(df, "node", "up", max_rounds=4)
