"""Closed sets of dishes against trying every set, and against counts from SQL."""

from __future__ import annotations

import itertools
import random

import pytest

from tests.compare import duckdb_rows
from tidewell.jobs import restaurant
from tidewell.operators.itemsets import closed_sets


def every_closed_set(rows, min_groups, min_size):
    held = {}
    for g, m in rows:
        if g is not None and m is not None:
            held.setdefault(g, set()).add(m)
    members = sorted(set().union(*held.values()))
    found = {}
    for size in range(min_size, len(members) + 1):
        for chosen in itertools.combinations(members, size):
            holders = [h for h in held.values() if h.issuperset(chosen)]
            if len(holders) >= min_groups and set.intersection(*holders) == set(chosen):
                found[chosen] = len(holders)
    return found


def made_up_rows(seed):
    """Orders of which many share a menu, one order with every dish, repeats and nulls."""
    rng = random.Random(seed)
    menus = [rng.sample(range(-2, 9), k) for k in (3, 4, 5, 7)]
    rows = [(0, m) for m in range(-2, 9)]
    for g in range(1, 90):
        rows += [(g, m) for m in rng.choice(menus) if rng.random() < 0.85] + [(g, rng.randrange(-2, 9))]
    rows += [(None, 1), (3, None), (4, None)] + rows[:30]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("min_groups,min_size,task_members", [(3, 3, 10**6), (2, 2, 60), (1, 3, 200), (5, 1, 0)])
def test_equals_trying_every_set(spark, min_groups, min_size, task_members):
    """Small tasks divide the rows of busy members once or several times."""
    rows = made_up_rows(min_groups)
    found = closed_sets(spark.createDataFrame(rows, "g long, m long"), "g", "m", min_groups, min_size, task_members).collect()
    assert len({tuple(r.members) for r in found}) == len(found)
    assert {tuple(r.members): r.together for r in found} == every_closed_set(rows, min_groups, min_size)


def test_nothing_frequent(spark):
    assert closed_sets(spark.createDataFrame([(1, 1), (2, 3)], "g long, m long"), "g", "m", 5).count() == 0
    assert closed_sets(spark.createDataFrame([], "g long, m long"), "g", "m", 5).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_bundles_have_their_counts_in_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {r.dishes: r for r in restaurant.dish_bundles(spark, data_dir).collect()}
    triples = duckdb_rows(data_dir, """
        WITH o AS (SELECT DISTINCT order_id, item_id FROM order_details WHERE item_id IS NOT NULL)
        SELECT concat_ws(',', a.item_id, b.item_id, c.item_id), count(*) FROM o a
        JOIN o b ON b.order_id = a.order_id AND b.item_id > a.item_id JOIN o c ON c.order_id = a.order_id AND c.item_id > b.item_id
        GROUP BY ALL HAVING count(*) >= 10""")[1]
    assert triples
    for dishes, together in triples:  # each triple, or a larger set with its count, is listed
        holders = [r.orders_together for r in found.values() if set(dishes.split(",")) <= set(r.dishes.split(","))]
        assert max(holders) == together
    assert all(r.size == len(r.dishes.split(",")) >= 3 for r in found.values())
