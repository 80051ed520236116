"""Daily traffic series: calendar spine, rolling means, sigma bands,
low-traffic detection and classical additive decomposition.

The input is long: ``(airport, fl_date, movements)``.  Its size is bounded by
airports x calendar days (about 400 x 1,100 for three years of a national
network), no matter how many flights produced it, so after the one big
aggregation everything here works on small data.  Per-airport windows are
partitioned by airport; each partition holds one row per calendar day, so
a hub airport is no larger than any other.  Network-wide series have one
row per calendar day and are handled as a single-key series.

Gaps: the calendar (spine) runs from the first to the last flight date.  An
airport's spine day without a row is a gap.  Windows use ``ROWS`` frames on
the full (airport x spine) grid, so a frame of 7 rows is always 7 calendar
days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.operators.traffic import movements

NETWORK = "__network__"


def daily_movements(flights: DataFrame) -> DataFrame:
    """All (airport, day) movement counts, one-way days included."""
    return movements(flights, "origin", "dest", ["fl_date"], "airport", require_both=False)


def served_both_ways(all_days: DataFrame) -> DataFrame:
    """The airport-day series: days with at least one departure and arrival."""
    return all_days.filter((F.col("departures") >= 1) & (F.col("arrivals") >= 1)).select(
        "airport", "fl_date", "departures", "arrivals", "movements"
    )


def spine_bounds(dated: DataFrame) -> DataFrame:
    """One row: first and last date and the number of calendar days."""
    return dated.agg(
        F.min("fl_date").alias("first_date"), F.max("fl_date").alias("last_date")
    ).select(
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("n_days"),
    )


def date_spine(bounds: DataFrame, first_days: int | None = None) -> DataFrame:
    """Every calendar day between the bounds, with zero-based position ``t``.

    ``first_days`` keeps only the first that many days.
    """
    spine = bounds.select(
        "first_date", "n_days",
        F.explode(F.sequence("first_date", "last_date")).alias("fl_date"),
    ).select(
        "fl_date",
        F.datediff("fl_date", "first_date").alias("t"),
        "n_days",
    )
    if first_days is not None:
        spine = spine.filter(F.col("t") < first_days).withColumn(
            "n_days", F.least(F.col("n_days"), F.lit(first_days))
        )
    return spine


def day_ordinal(
    series: DataFrame, start: dt.date, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Number the days of a dated table from ``start`` (day 0) as ``t`` and
    keep positions ``first`` .. ``last`` (inclusive) when given."""
    out = series.withColumn("t", F.datediff(F.col("fl_date"), F.lit(start)))
    if first is not None:
        out = out.filter(F.col("t") >= first)
    if last is not None:
        out = out.filter(F.col("t") <= last)
    return out


def date_at(start: dt.date, t: Column | str) -> Column:
    """The calendar date at zero-based position ``t`` from ``start``."""
    pos = F.col(t) if isinstance(t, str) else t
    return F.date_add(F.lit(start), pos.cast("int"))


def airport_grid(series: DataFrame, bounds: DataFrame, first_days: int | None = None) -> DataFrame:
    """(airport, fl_date, t, n_days, value) for every airport and spine day.

    ``value`` is null on gaps.  Built per airport by exploding the calendar
    from the one-row bounds (a broadcast of a single row), then matched to
    the series with an equi-join on (airport, fl_date).
    """
    airports = series.select("airport").distinct()
    grid = airports.join(F.broadcast(bounds), how="cross").select(
        "airport", "first_date", "n_days",
        F.explode(F.sequence("first_date", "last_date")).alias("fl_date"),
    ).select("airport", "fl_date", F.datediff("fl_date", "first_date").alias("t"), "n_days")
    if first_days is not None:
        grid = grid.filter(F.col("t") < first_days).withColumn(
            "n_days", F.least(F.col("n_days"), F.lit(first_days))
        )
    values = series.select("airport", "fl_date", F.col("movements").alias("value"))
    return grid.join(values, ["airport", "fl_date"], "left")


def network_totals(series: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per spine day the sum of all airports' values, gaps as 0."""
    per_day = series.groupBy("fl_date").agg(F.sum("movements").alias("total"))
    return (
        date_spine(bounds)
        .join(per_day, "fl_date", "left")
        .select("fl_date", "t", "n_days",
                F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("movements"))
    )


def rolling_mean(grid: DataFrame, window: int = 7) -> DataFrame:
    """Trailing mean of ``window`` days, 0 when any day in it is a gap.

    Rows start at the ``window``-th spine day; ``window_start`` is the first
    day of the frame.
    """
    w = Window.partitionBy("airport").orderBy("t").rowsBetween(-(window - 1), 0)
    present = F.count("value").over(w)
    total = F.sum("value").over(w)
    mean = F.when(present == window, total / F.lit(float(window))).otherwise(F.lit(0.0))
    return (
        grid.select("airport", "fl_date", "t", mean.alias("rolling_mean"))
        .filter(F.col("t") >= window - 1)
        .select(
            "airport", "fl_date",
            F.date_sub("fl_date", window - 1).alias("window_start"),
            "rolling_mean", "t",
        )
    )


def network_rolling_total(rolling: DataFrame) -> DataFrame:
    return rolling.groupBy("fl_date").agg(F.sum("rolling_mean").alias("rolling_total"))


def band_columns(mean: Column, sigma: Column) -> list[Column]:
    return [
        mean.alias("mean"),
        sigma.alias("sigma"),
        (mean - sigma).alias("lower_1"),
        (mean + sigma).alias("upper_1"),
        (mean - 3 * sigma).alias("lower_3"),
        (mean + 3 * sigma).alias("upper_3"),
    ]


def sigma_bands(values: DataFrame, value_col: str) -> DataFrame:
    """One row: mean, population sigma and 1- and 3-sigma bands."""
    stats = values.agg(
        F.avg(value_col).cast("double").alias("_m"),
        F.stddev_pop(value_col).cast("double").alias("_s"),
    )
    return stats.select(*band_columns(F.col("_m"), F.col("_s")))


def sigma_bands_by(values: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Per key: number of values, mean, population sigma and bands."""
    stats = values.groupBy(*keys).agg(
        F.count(value_col).alias("n_days"),
        F.avg(value_col).cast("double").alias("_m"),
        F.stddev_pop(value_col).cast("double").alias("_s"),
    )
    return stats.select(*keys, "n_days", *band_columns(F.col("_m"), F.col("_s")))


def low_threshold(values: DataFrame, value_col: str, k: float = 3.0) -> DataFrame:
    """One row: mean - k * population sigma over all values."""
    return values.agg(
        (F.avg(value_col) - F.lit(k) * F.stddev_pop(value_col)).cast("double").alias("threshold")
    )


def below_threshold(values: DataFrame, value_col: str, threshold: DataFrame) -> DataFrame:
    """Rows strictly below a one-row ``threshold`` (broadcast: a single row)."""
    return values.join(F.broadcast(threshold), how="cross").filter(
        F.col(value_col) < F.col("threshold")
    )


def below_own_threshold(values: DataFrame, key: str, value_col: str, k: float = 3.0) -> DataFrame:
    """Rows strictly below their key's mean - k * population sigma."""
    w = Window.partitionBy(key)
    threshold = (F.avg(value_col).over(w) - F.lit(k) * F.stddev_pop(value_col).over(w)).cast(
        "double"
    )
    return values.withColumn("threshold", threshold).filter(
        F.col(value_col) < F.col("threshold")
    )


def log10_positive(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > 0, F.log10(x.cast("double")))


def decompose(grid: DataFrame, keys: list[str], period: int = 30) -> DataFrame:
    """Classical additive decomposition of ``value`` along ``t`` per key.

    ``grid`` has one row per key and spine day with columns ``t``,
    ``n_days`` and ``value`` (gaps already 0).  The trend is the centred
    moving average of ``period`` (for an even period, ``period + 1`` points
    with half weight at both ends); it is null within half a period of
    either end.  The seasonal part is the mean detrended value per phase
    ``t mod period``, centred to mean zero; the residual is what is left.
    Series shorter than two periods get null components.
    """
    half = period // 2
    order = Window.partitionBy(*keys).orderBy("t")
    if period % 2 == 0:
        left = F.sum("value").over(order.rowsBetween(-half, half - 1))
        right = F.sum("value").over(order.rowsBetween(-(half - 1), half))
        trend_expr = (left + right) / F.lit(2.0 * period)
    else:
        trend_expr = F.sum("value").over(order.rowsBetween(-half, half)) / F.lit(float(period))
    valid = (
        (F.col("t") >= half)
        & (F.col("t") <= F.col("n_days") - half - 1)
        & (F.col("n_days") >= 2 * period)
    )
    with_trend = grid.withColumn("trend", F.when(valid, trend_expr)).withColumn(
        "phase", F.pmod(F.col("t"), F.lit(period))
    )
    phase_means = (
        with_trend.filter(F.col("trend").isNotNull())
        .groupBy(*keys, "phase")
        .agg(F.avg(F.col("value") - F.col("trend")).alias("phase_mean"))
    )
    centred = phase_means.withColumn(
        "seasonal_part",
        F.col("phase_mean") - F.avg("phase_mean").over(Window.partitionBy(*keys)),
    ).select(*keys, "phase", "seasonal_part")
    out = with_trend.join(centred, [*keys, "phase"], "left")
    seasonal = F.when(F.col("n_days") >= 2 * period, F.col("seasonal_part"))
    return out.select(
        *keys,
        "fl_date",
        F.col("value").cast("double").alias("observed"),
        F.col("trend").cast("double").alias("trend"),
        seasonal.cast("double").alias("seasonal"),
        (F.col("value") - F.col("trend") - seasonal).cast("double").alias("residual"),
    )


def fill_gaps(grid: DataFrame) -> DataFrame:
    return grid.withColumn("value", F.coalesce(F.col("value"), F.lit(0)))


def network_grid(totals: DataFrame) -> DataFrame:
    """The network total as a single-key series for ``decompose``."""
    return totals.select(
        F.lit(NETWORK).alias("airport"), "fl_date", "t", "n_days",
        F.col("movements").alias("value"),
    )
