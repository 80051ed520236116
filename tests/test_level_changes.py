"""Changes of level and forecasts of daily series."""

import datetime as dt
import math
from itertools import combinations

import numpy as np

from aerotrace.operators.changepoints import best_cuts, changepoints
from aerotrace.operators.forecast import forecast_traffic, forecast_values

GRID = "airport string, fl_date date, value bigint"
FIRST = dt.date(2015, 1, 1)


def all_splits(values, shortest, price):
    """The best split among all there are."""
    size, best = len(values), None
    for count in range(size // shortest):
        for cuts in combinations(range(shortest, size - shortest + 1), count):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= shortest:
                cost = sum(((part - part.mean()) ** 2).sum() for part in parts) + price * count * values.var() * math.log(size)
                if best is None or cost < best[0] * (1 - 1e-9):
                    best = cost, list(cuts)
    return best[1]


def test_cuts_equal_the_best_of_all_splits():
    random_, several = np.random.default_rng(8), 0
    for size in (5, 8, 15, 22, 22, 22, 22):
        for spread in (0, 1, 4):
            levels = np.repeat(random_.integers(0, 20, 4), -(-size // 4))[:size]
            values = (levels + random_.integers(-spread, spread + 1, size)).astype(float)
            cuts = best_cuts(values, 4, 0.3)
            assert cuts == all_splits(values, 4, 0.3)
            assert cuts == best_cuts(1000 * values, 4, 0.3)
            several += len(cuts) > 1
    assert several > 3
    assert best_cuts(np.zeros(30), 4, 0.3) == []
    assert best_cuts(np.array([0.0, 0, 0, 5, 5, 5, 0, 0, 0]), 4, 0.01) == [4]  # as good as 5, and earlier


def test_planted_change_of_level(spark):
    days = [("UP", FIRST + dt.timedelta(day), 10 + day % 3 + 20 * (day >= 500)) for day in range(1000)]
    flat = [("FLAT", FIRST + dt.timedelta(day), 10 + day % 7) for day in range(1000)]
    short = [("NEW", FIRST + dt.timedelta(day), 90 * (day > 300)) for day in range(700)]
    rows = changepoints(spark.createDataFrame(days + flat + short, GRID)).collect()
    assert [(row["airport"], row["changed_on"]) for row in rows] == [("UP", FIRST + dt.timedelta(500))]
    assert round(rows[0]["mean_after"] - rows[0]["mean_before"]) == 20


def test_forecasts_learn_the_week_and_not_the_future(spark):
    week = [40, 42, 41, 45, 50, 20, 15]
    noise = np.random.default_rng(2).integers(-6, 7, 400)
    values = [week[day % 7] + int(noise[day]) for day in range(400)]
    table = lambda series: spark.createDataFrame(
        [("A", FIRST + dt.timedelta(day), value) for day, value in enumerate(series)]
        + [("B", FIRST + dt.timedelta(day), 3) for day in range(59)], GRID)
    rows = sorted(forecast_traffic(table(values)).collect(), key=lambda row: row["fl_date"])
    assert len(rows) == 60 and {row["airport"] for row in rows} == {"A"}
    assert [row["movements"] for row in rows] == values[-30:] + [None] * 30
    own = np.mean([(row["forecast"] - row["movements"]) ** 2 for row in rows[:30]])
    repeated = np.mean([(values[363 + day % 7] - values[370 + day]) ** 2 for day in range(30)])
    assert own < 0.8 * repeated
    changed = sorted(forecast_traffic(table(values[:-30] + [0] * 30)).collect(), key=lambda row: row["fl_date"])
    assert [row["forecast"] for row in changed[:30]] == [row["forecast"] for row in rows[:30]]
    assert (forecast_values(np.array([5.0] * 40 + [0.0] * 90), 30) >= 0).all()
