"""Level shifts against trying every cut, on planted shifts, and on the layoffs tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from tidewell.operators.segments import level_periods
from tidewell.plans.layoffs import layoffs_level_shifts


def cost(values, periods):
    steps = [(b - a) ** 2 for a, b in itertools.pairwise(values)]
    penalty = sum(steps) / len(steps) * math.log(len(values)) if steps else 0
    spread = sum(sum((v - np.mean(values[a:b])) ** 2 for v in values[a:b]) for a, b in periods)
    return spread + penalty * (len(periods) - 1)


def every_cut(n):
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            yield list(itertools.pairwise([0, *cuts, n]))


def test_equals_trying_every_cut():
    rng = np.random.default_rng(5)
    for n in range(1, 12):
        for _ in range(12):
            values = rng.integers(0, 4, n) + rng.choice([0, 30], n).cumsum() * rng.integers(0, 2)
            found = level_periods(values.astype(float))
            assert found[0][0] == 0 and found[-1][1] == n and all(a[1] == b[0] for a, b in itertools.pairwise(found))
            assert cost(values, found) == pytest.approx(min(cost(values, p) for p in every_cut(n)))


def test_planted_shifts_and_constant_series():
    noise = np.tile([0.0, 2.0, 1.0, 3.0], 15)
    assert level_periods(noise + np.repeat([10.0, 60.0, 30.0], 20)) == [(0, 20), (20, 40), (40, 60)]
    assert level_periods(np.full(50, 0.1)) == [(0, 50)]
    assert level_periods(np.zeros(0)) == []


def test_industries_share_the_calendar(spark):
    day = dt.date
    rows = [("Retail ", "10", day(2022, 11, 3)), ("retail", "x", day(2022, 12, 3)), (None, "7", day(2023, 2, 1)),
            (None, None, day(2023, 2, 9)), ("Food", "5", None)]
    found = layoffs_level_shifts(spark.createDataFrame(rows, "industry string, total_laid_off string, date date")).collect()
    covered = {}
    for r in found:
        months = (r.last_month.year - r.first_month.year) * 12 + r.last_month.month - r.first_month.month + 1
        covered.setdefault(r.industry, []).append((months, months * r.mean_laid_off))
    assert {k: (sum(m for m, _ in v), sum(s for _, s in v)) for k, v in covered.items()} == {"Retail ": (4, 10), None: (4, 7)}
    assert layoffs_level_shifts(spark.createDataFrame([], "industry string, total_laid_off string, date date")).collect() == []
