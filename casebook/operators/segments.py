"""Cutting a series of numbers into stretches of one level each."""

from __future__ import annotations

import numpy as np

# Results closer than this share of the series' sum of squares count as equal.
ROUNDING = 1e-12


def segment_starts(values: np.ndarray, penalty: float, least: int) -> np.ndarray:
    """Where the segments of the best cut of ``values`` start, the first always at 0.

    The best cut has the smallest sum of squared distances from the segments'
    means plus ``penalty`` per cut; of equal ones that with fewest segments, then
    with the earliest cuts.  Segments have at least ``least`` values; a series too
    short for two of them stays whole.

    Works from the end: the best cut from a place on is a first segment and the
    best cut behind it.
    """
    n = len(values)
    centred = values - np.mean(values)
    sums = np.append(0.0, np.cumsum(centred))
    squares = np.append(0.0, np.cumsum(centred**2))
    cost, segments, first_end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -penalty
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        equal = np.flatnonzero(total <= total.min() + ROUNDING * squares[n])
        best = equal[np.argmin(segments[ends[equal]])]
        cost[start], segments[start], first_end[start] = total[best], segments[ends[best]] + 1, ends[best]
    starts = [0]
    while first_end[starts[-1]] < n:
        starts.append(first_end[starts[-1]])
    return np.array(starts)
