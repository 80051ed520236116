"""Daily time-series jobs over the airport-day movement series.

The series is ``airport_traffic_by_day`` (current flights, airport-days with
both departures and arrivals); the calendar runs from the first to the last
date of all current flights.  Both come from one checkpointed aggregate of
the flights, so each job reads and shuffles the flights once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.operators import changepoints, forecast, pivot, timeseries as ts
from aerotrace.plans.reports import current_flight_rows
from aerotrace.session import ensure_checkpoint_dir
from aerotrace.sources import sinks
from aerotrace.staging import keep


def _series_and_bounds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The airport-day series and the calendar bounds, from one pass.

    The per-(airport, day) aggregate is small (airports x days) and feeds
    several branches that prune it differently, so it is checkpointed once
    to the shared checkpoint folder; otherwise each branch would re-read and
    re-de-duplicate the raw lines.
    """
    ensure_checkpoint_dir(spark)
    all_days = ts.daily_movements(current_flight_rows(spark, tables_dir)).checkpoint()
    return ts.served_both_ways(all_days), ts.spine_bounds(all_days)


def _rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    return ts.rolling_mean(ts.airport_grid(series, bounds))


def airport_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rolling(spark, tables_dir).select("airport", "fl_date", "window_start", "rolling_mean")


def network_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    return ts.network_totals(series, bounds).select("fl_date", "movements")


def network_rolling_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.network_rolling_total(_rolling(spark, tables_dir)).select("fl_date", "rolling_total")


def network_traffic_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    return ts.sigma_bands(ts.network_totals(series, bounds), "movements")


def airport_traffic_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, _ = _series_and_bounds(spark, tables_dir)
    return ts.sigma_bands_by(series, ["airport"], "movements")


def network_low_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    totals = ts.network_totals(series, bounds)
    low = ts.below_threshold(totals, "movements", ts.low_threshold(totals, "movements"))
    return low.select("fl_date", "movements", "threshold")


def network_low_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = ts.network_rolling_total(_rolling(spark, tables_dir))
    low = ts.below_threshold(totals, "rolling_total", ts.low_threshold(totals, "rolling_total"))
    return low.select("fl_date", "rolling_total", "threshold")


def airport_low_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, _ = _series_and_bounds(spark, tables_dir)
    low = ts.below_own_threshold(series, "airport", "movements")
    return low.select("airport", "fl_date", "movements", "threshold")


def airport_low_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    low = ts.below_own_threshold(_rolling(spark, tables_dir), "airport", "rolling_mean")
    return low.select("airport", "fl_date", "rolling_mean", "threshold")


def airport_below_network_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    threshold = ts.low_threshold(ts.network_totals(series, bounds), "movements")
    low = ts.below_threshold(series, "movements", threshold)
    return low.select("airport", "fl_date", "movements", "threshold")


def network_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    grid = ts.network_grid(ts.network_totals(series, bounds))
    return ts.decompose(grid, ["airport"], period=30).select(
        "fl_date", "observed", "trend", "seasonal", "residual"
    )


def airport_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    grid = ts.fill_gaps(ts.airport_grid(series, bounds))
    return ts.decompose(grid, ["airport"], period=30)


def airport_decomposition_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    grid = ts.fill_gaps(ts.airport_grid(series, bounds, first_days=365))
    return ts.decompose(grid, ["airport"], period=30)


def traffic_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which an airport's level of daily traffic changed for good."""
    series, bounds = _series_and_bounds(spark, tables_dir)
    return changepoints.changepoints(ts.fill_gaps(ts.airport_grid(series, bounds)))


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's next 30 days, and a forecast of its last 30 to compare with."""
    series, bounds = _series_and_bounds(spark, tables_dir)
    return forecast.forecast_traffic(ts.fill_gaps(ts.airport_grid(series, bounds)))


def _log_traffic(totals: DataFrame, weekly: DataFrame) -> DataFrame:
    return totals.join(weekly, "fl_date", "left").select(
        "fl_date",
        ts.log10_positive("movements").alias("log_movements"),
        ts.log10_positive("rolling_total").alias("log_rolling"),
    )


def network_log_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, bounds = _series_and_bounds(spark, tables_dir)
    rolling = ts.rolling_mean(ts.airport_grid(series, bounds))
    return _log_traffic(ts.network_totals(series, bounds), ts.network_rolling_total(rolling))


def airport_day_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide airport x date cross-tab of movements, one ``dYYYYMMDD`` column
    per date observed in the series.

    The date list is read from the (small, aggregated) series first so the
    pivot has a fixed schema.  Meant for export; analyses use the long form.
    """
    series, _ = _series_and_bounds(spark, tables_dir)
    dates = [r[0] for r in series.select("fl_date").distinct().orderBy("fl_date").collect()]
    return pivot.pivot_dates(series, ["airport"], "movements", dates)


def airport_day_matrix_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = airport_day_matrix(spark, tables_dir)
    return pivot.unpivot_dates(wide, ["airport"], "movements").select(
        "airport", "fl_date", F.col("movements").cast("bigint").alias("movements")
    )


def run_traffic_study(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute every daily-traffic result from one read of the flights and write each as
    CSV to its folder in ``out_dir``, replacing earlier ones.  Returns (output, rows)."""
    series, bounds = _series_and_bounds(spark, tables_dir)
    series, bounds = keep(series, "airport-days"), keep(bounds, "calendar")
    grid = ts.airport_grid(series, bounds)
    rolling, totals = keep(ts.rolling_mean(grid), "rolling"), keep(ts.network_totals(series, bounds), "totals")
    weekly = keep(ts.network_rolling_total(rolling), "weekly")
    outputs = {
        "airport_traffic_by_day": series,
        "airport_rolling_mean": rolling.drop("t"),
        "network_daily_total": totals.select("fl_date", "movements"),
        "network_rolling_total": weekly,
        "network_log_traffic": _log_traffic(totals, weekly),
        "network_traffic_bands": ts.sigma_bands(totals, "movements"),
        "airport_traffic_bands": ts.sigma_bands_by(series, ["airport"], "movements"),
        "network_low_days": ts.below_threshold(
            totals, "movements", ts.low_threshold(totals, "movements")).select("fl_date", "movements", "threshold"),
        "network_low_weeks": ts.below_threshold(weekly, "rolling_total", ts.low_threshold(weekly, "rolling_total")),
        "airport_low_days": ts.below_own_threshold(series, "airport", "movements").select(
            "airport", "fl_date", "movements", "threshold"),
        "airport_low_weeks": ts.below_own_threshold(rolling, "airport", "rolling_mean").select(
            "airport", "fl_date", "rolling_mean", "threshold"),
        "airport_below_network_threshold": ts.below_threshold(
            series, "movements", ts.low_threshold(totals, "movements")).select("airport", "fl_date", "movements", "threshold"),
        "network_decomposition": ts.decompose(ts.network_grid(totals), ["airport"]).drop("airport"),
        "airport_decomposition": ts.decompose(ts.fill_gaps(grid), ["airport"]),
        "airport_decomposition_first_year": ts.decompose(
            ts.fill_gaps(ts.airport_grid(series, bounds, first_days=365)), ["airport"]),
    }
    rows = []
    for name, output in outputs.items():
        output = keep(output, name)
        sinks.sink_csv(output, f"{out_dir}/{name}")
        rows.append((name, output.count()))
    return spark.createDataFrame(rows, "output string, rows bigint")


def traffic_study_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``run_traffic_study``, by default into the folder ``traffic_study`` on shared
    storage."""
    return run_traffic_study(
        spark, tables_dir, out_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/traffic_study")
