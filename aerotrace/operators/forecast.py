"""Forecasts of daily series by exponential smoothing with a weekly season.

A series is followed day by day.  Each value corrects the present level and the effect of
its day of the week by a part of the forecast's error.  Several such parts are tried, and
those that forecast the series' own past best, one day ahead, are used.
A series has one value a day, so one task holds one airport's calendar.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SEASON = 7
HORIZON = 30
# Parts of an error that correct the level and the day's effect.
LEVEL_PARTS = (0.01, 0.03, 0.1, 0.3)
SEASON_PARTS = (0.01, 0.05, 0.2)

FORECASTS = "airport string, fl_date date, movements bigint, forecast double"


def forecast_values(values: np.ndarray, ahead: int) -> np.ndarray:
    """The ``ahead`` values expected after ``values`` (28 at least), never below 0."""
    level_part, season_part = np.array(list(product(LEVEL_PARTS, SEASON_PARTS))).T
    first = values[: 4 * SEASON].reshape(4, SEASON).mean(axis=0)
    level = np.full(len(level_part), first.mean())
    effects = np.repeat((first - first.mean())[:, None], len(level_part), axis=1)
    errors = np.zeros(len(level_part))
    for day, value in enumerate(values):
        error = value - level - effects[day % SEASON]
        errors += error * error
        level = level + level_part * error
        effects[day % SEASON] += season_part * error
    best = int(np.argmin(errors))
    days = np.arange(len(values), len(values) + ahead) % SEASON
    return np.maximum(level[best] + effects[days, best], 0.0)


def forecast_traffic(grid: DataFrame, ahead: int = HORIZON) -> DataFrame:
    """Per airport: forecasts of the last ``ahead`` calendar days, learned from the days
    before them, and of as many days after the calendar, learned from all.

    ``grid`` has a row per airport and calendar day with its ``value``.  Calendars of less
    than twice ``ahead`` days give no rows.
    """
    def one_airport(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("fl_date")
        values = series["value"].to_numpy(float)
        if len(values) < 2 * ahead:
            return pd.DataFrame(columns=["airport", "fl_date", "movements", "forecast"], dtype=object)
        known = series["fl_date"].iloc[-ahead:].tolist()
        later = [known[-1] + pd.Timedelta(days=day).to_pytimedelta() for day in range(1, ahead + 1)]
        return pd.DataFrame({
            "airport": series["airport"].iloc[0], "fl_date": known + later,
            "movements": pd.array([*series["value"].iloc[-ahead:].astype(int), *[None] * ahead], "Int64"),
            "forecast": np.concatenate([forecast_values(values[:-ahead], ahead), forecast_values(values, ahead)])})

    return grid.select("airport", "fl_date", "value").groupBy("airport").applyInPandas(one_airport, FORECASTS)
