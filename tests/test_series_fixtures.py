"""Time-series operators on small series with answers worked out by hand."""

import datetime as dt

import pytest

from aerotrace.operators import timeseries as ts

START = dt.date(2015, 1, 1)


def _series(spark, values, skip=()):
    rows = [("X", START + dt.timedelta(days=i), v) for i, v in enumerate(values) if i not in skip]
    return spark.createDataFrame(rows, "airport string, fl_date date, movements bigint")


def _rolling(spark, values, skip=()):
    series = _series(spark, values, skip)
    out = ts.rolling_mean(ts.airport_grid(series, ts.spine_bounds(series)))
    return [r.rolling_mean for r in out.orderBy("fl_date").collect()]


def test_rolling_mean(spark):
    assert _rolling(spark, list(range(1, 11))) == [4.0, 5.0, 6.0, 7.0]


def test_rolling_mean_with_gap(spark):
    assert _rolling(spark, list(range(1, 11)), skip={1}) == [0.0, 0.0, 6.0, 7.0]


def test_rolling_window_start_is_six_days_back(spark):
    series = _series(spark, list(range(1, 11)))
    first = ts.rolling_mean(ts.airport_grid(series, ts.spine_bounds(series))).orderBy("fl_date").first()
    assert first.window_start == START and first.fl_date == START + dt.timedelta(days=6)


def test_low_day_uses_population_sigma(spark):
    series = _series(spark, [100] * 19 + [0])
    low = ts.below_own_threshold(series, "airport", "movements").collect()
    assert len(low) == 1 and low[0].movements == 0
    assert low[0].threshold == pytest.approx(29.616516, abs=1e-6)
    bands = ts.sigma_bands(series, "movements").first()
    assert bands.mean == 95 and bands.sigma == pytest.approx(21.794495, abs=1e-6)


def test_low_day_comparison_is_strict(spark):
    series = _series(spark, [100] * 9 + [0])
    threshold = ts.low_threshold(series, "movements")
    assert threshold.first().threshold == pytest.approx(0.0, abs=1e-9)
    assert ts.below_threshold(series, "movements", threshold).count() == 0


def test_decomposition_period_four(spark):
    values = [13, 10, 9, 14, 17, 14, 13, 18, 21, 18, 17, 22]
    series = _series(spark, values)
    grid = ts.fill_gaps(ts.airport_grid(series, ts.spine_bounds(series)))
    rows = ts.decompose(grid, ["airport"], period=4).orderBy("fl_date").collect()
    trend = [r.trend for r in rows]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:-2] == pytest.approx([12, 13, 14, 15, 16, 17, 18, 19])
    assert [r.seasonal for r in rows] == pytest.approx([3, -1, -3, 1] * 3)
    assert [r.residual for r in rows[2:-2]] == pytest.approx([0] * 8, abs=1e-9)
    assert all(r.observed + 0 == v for r, v in zip(rows, values))


def test_short_series_has_no_components(spark):
    series = _series(spark, list(range(1, 40)))
    grid = ts.fill_gaps(ts.airport_grid(series, ts.spine_bounds(series)))
    rows = ts.decompose(grid, ["airport"], period=30).collect()
    assert all(r.trend is None and r.seasonal is None and r.residual is None for r in rows)


def test_network_total_counts_gaps_as_zero(spark):
    series = _series(spark, [5, 7, 9], skip={1})
    totals = ts.network_totals(series, ts.spine_bounds(series)).orderBy("fl_date").collect()
    assert [r.movements for r in totals] == [5, 0, 9]


def test_day_ordinal_slices_and_maps_back(spark):
    series = _series(spark, list(range(10)))
    sliced = ts.day_ordinal(series, START, first=2, last=4)
    rows = sliced.select("t", ts.date_at(START, "t").alias("d"), "fl_date").orderBy("t").collect()
    assert [r.t for r in rows] == [2, 3, 4]
    assert all(r.d == r.fl_date for r in rows)
