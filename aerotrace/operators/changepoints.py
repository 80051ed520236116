"""Dates on which the level of a daily series changed for good.

A series is cut into stretches so that the squared differences from each stretch's mean,
plus a price for each cut, are least.  The best way to cut the rest of a series from a
date on does not depend on what came before, so it is worked out from the end.  A series
has one value a day, so one task holds one airport's calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST_STRETCH = 365
PRICE = 3.0
# Costs that differ by less, as a share of the uncut series' cost, count as equal.
EQUAL = 1e-9

CHANGES = "airport string, changed_on date, mean_before double, mean_after double"


def best_cuts(values: np.ndarray, shortest: int = SHORTEST_STRETCH, price: float = PRICE) -> list[int]:
    """Positions at which new stretches begin.  Of equally good splits, the one with the
    fewest cuts holds, then the one with the earliest."""
    size = len(values)
    if size < 2 * shortest:
        return []
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    penalty, equal = price * squares[-1] / size * math.log(size), EQUAL * squares[-1]

    def spread(begin: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[begin] - (sums[ends] - sums[begin]) ** 2 / (ends - begin)

    cost, cuts, following = np.full(size, np.inf), np.zeros(size, int), np.full(size, size)
    for begin in [*range(size - shortest, shortest - 1, -1), 0]:
        cost[begin] = spread(begin, np.array([size]))[0]
        ends = np.arange(begin + shortest, size - shortest + 1)
        if not len(ends):
            continue
        costs = spread(begin, ends) + penalty + cost[ends]
        good = np.flatnonzero(costs <= costs.min() + equal)
        chosen = good[np.argmin(cuts[ends[good]])]  # the first of those with fewest cuts
        if costs[chosen] < cost[begin] - equal:
            cost[begin], cuts[begin], following[begin] = costs[chosen], cuts[ends[chosen]] + 1, ends[chosen]
    found, at = [], following[0]
    while at < size:
        found.append(int(at))
        at = following[at]
    return found


def changepoints(grid: DataFrame) -> DataFrame:
    """Per cut of each airport's series: the first date of the new stretch and the means
    of the stretches before and after it.  ``grid`` has a row per airport and calendar
    day with its ``value``."""
    def one_airport(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("fl_date")
        values = series["value"].to_numpy(float)
        cuts = best_cuts(values)
        means = [part.mean() for part in np.split(values, cuts)]
        return pd.DataFrame({"airport": series["airport"].iloc[0], "changed_on": series["fl_date"].to_numpy()[cuts],
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return grid.select("airport", "fl_date", "value").groupBy("airport").applyInPandas(one_airport, CHANGES)
