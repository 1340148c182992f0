"""Column dependencies against every set of columns, counted in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tidewell.jobs import layoffs


def brute_force(names, rows, max_columns=3, max_broken=0.05):
    found = {}
    for size in range(1, max_columns + 1):
        for x in combinations(range(len(names)), size):
            for a in set(range(len(names))) - set(x):
                if any((y, a) in found for n in range(1, size) for y in combinations(x, n)):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in x)][r[a]] += 1
                broken = (len(rows) - sum(max(c.values()) for c in groups.values())) / max(len(rows), 1)
                if rows and broken <= max_broken:
                    found[x, a] = broken
    return {(",".join(names[i] for i in x), names[a]): broken for (x, a), broken in found.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_layoff_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{data_dir}/layoffs.parquet")
    found = {(r.determinant, r.dependent): r.broken_share for r in layoffs.column_dependencies(spark, data_dir).collect()}
    assert found == pytest.approx(brute_force(table.columns, [tuple(r) for r in table.collect()]))
    assert found
