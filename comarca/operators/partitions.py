"""Best ways to cut an ordered list of values into contiguous groups, by dynamic programming.

These helpers work on one list, or on many of equal length, inside a Spark task.
"""

from __future__ import annotations

import numpy as np

#: Relative difference up to which two sums of squares count as equal.
TIE = 1e-9


def _costs(values: np.ndarray, counts: np.ndarray, start: int) -> np.ndarray:
    """Sum of squared differences from the mean for the groups that begin at ``start``, by their last position."""
    n = np.cumsum(counts[start:])
    centred = values[start:] - values[start]
    total = np.cumsum(counts[start:] * centred)
    return np.maximum(np.cumsum(counts[start:] * centred * centred) - total * total / n, 0)


def natural_breaks(values: np.ndarray, counts: np.ndarray, groups: int) -> list[int]:
    """Last positions of the groups with the least sum of squared differences from their means.

    ``values`` ascend and differ, ``counts`` tells how often each occurs. With fewer values than groups each is
    its own. Of equally good divisions the one with the lowest first limit that differs counts.
    """
    size = len(values)
    groups = min(groups, size)
    values = values - values.mean()
    rest = np.full((groups + 1, size + 1), np.inf)  # least sum for dividing the values from a position on
    rest[0, size] = 0
    for start in range(size - 1, -1, -1):
        cost = _costs(values, counts, start)
        for k in range(1, groups + 1):
            rest[k, start] = (cost + rest[k - 1, start + 1 :]).min()
    limits, start, spent = [], 0, 0.0
    most = rest[groups, 0] * (1 + TIE) + 1e-12
    for k in range(groups, 0, -1):
        cost = _costs(values, counts, start)
        end = int(np.argmax(spent + cost + rest[k - 1, start + 1 :] <= most))
        spent += cost[end]
        start += end + 1
        limits.append(start - 1)
    return limits


def level_periods(series: np.ndarray, penalty: float) -> np.ndarray:
    """Whether a new period begins at each value, for many series of equal length (one in each row).

    The periods minimise the sum of squared differences from their means plus ``penalty`` for each. Of sums that differ
    by no more than 1e-9, the one with the fewest periods counts, then the one with the shortest first period that differs.
    """
    many, size = series.shape
    cost = np.full((size, size + 1, many), np.inf)  # of a period from the first index up to the second
    for start in range(size):
        part = series[:, start:] - series[:, start : start + 1]
        n = np.arange(1, size - start + 1)
        total = np.cumsum(part, axis=1)
        cost[start, start + 1 :] = np.maximum(np.cumsum(part * part, axis=1) - total * total / n, 0).T
    rest = np.full((size + 1, size + 1, many), np.inf)  # by number of periods and first value
    rest[0, size] = 0
    for k in range(1, size + 1):
        for start in range(size):
            rest[k, start] = (cost[start, start + 1 :] + rest[k - 1, start + 1 :]).min(axis=0)
    sums = rest[:, 0] + penalty * np.arange(size + 1)[:, None]
    limit = sums.min(axis=0) + TIE
    periods = (sums <= limit).argmax(axis=0)
    begins = np.zeros((many, size), bool)
    for row in range(many):
        start, spent = 0, penalty * periods[row]
        for left in range(periods[row], 0, -1):
            begins[row, start] = True
            ends = spent + cost[start, start + 1 :, row] + rest[left - 1, start + 1 :, row] <= limit[row]
            end = start + 1 + int(ends.argmax())
            spent += cost[start, end, row]
            start = end
    return begins
