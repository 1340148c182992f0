"""Where the level of a series changes."""

from __future__ import annotations

import numpy as np


def level_periods(values: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into the periods of constant level that fit it best: ``(start, end)``, end excluded.

    Least in total are the squared distances from each period's mean, plus a penalty for every
    period after the first: the mean squared step between neighbours, times the logarithm of the
    length. The best cut up to each position is built on the best cuts before it. A start that has
    fallen behind by then can never catch up, and is no longer tried.
    """
    n = len(values)
    if n < 2 or (values == values[0]).all():
        return [(0, n)] if n else []
    shifted = values - values.mean()
    penalty = np.mean(np.diff(values) ** 2) * np.log(n)
    total, squares = (np.r_[0.0, np.cumsum(v)] for v in (shifted, shifted ** 2))
    best = np.r_[-penalty, np.zeros(n)]
    start_of = np.zeros(n + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, n + 1):
        costs = best[starts] + squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        chosen = costs.argmin()
        best[end], start_of[end] = costs[chosen] + penalty, starts[chosen]
        starts = np.r_[starts[costs <= best[end]], end]
    periods, end = [], n
    while end:
        periods.append((int(start_of[end]), end))
        end = periods[-1][0]
    return periods[::-1]
