"""Line-level checks: per-file validation, late reports and corrections.

Lines are counted once by aggregating on (src_file, src_line) first, with
partial aggregation in the map tasks, so repeated loads of a line never
pile up in one task; per-file and per-flight results are then aggregates of
those distinct lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.columns import file_month, parse_flight_date
from aerotrace.operators.flights import good_lines
from aerotrace.schema import FLIGHT_KEY, LINE_KEY


def _months(date_col) -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col)


def file_validation_report(raw: DataFrame) -> DataFrame:
    """Per source file: line, header, repeat, short, late and missing-carrier
    counts and the date range of its lines.

    Each line is first reduced to fixed-width flags, then to one row per
    (src_file, src_line) with its number of copies (copies are identical, so
    any copy's flags do), then summed per file.  Fixed-width buffers keep
    both steps in hash aggregation with map-side partial results.
    """
    header = F.col("year").eqNullSafe(F.lit("YEAR"))
    body = ~header
    date = parse_flight_date("fl_date")
    flags = raw.select(
        *LINE_KEY,
        header.alias("is_header"),
        (body & F.col("arr_time_blk").isNull()).alias("is_short"),
        F.coalesce(body & (_months(date) < _months(file_month("src_file"))), F.lit(False))
        .alias("is_late"),
        (body & F.col("carrier").isin("NULL", "")).alias("no_carrier"),
        F.when(body, date).alias("body_date"),
    )
    per_line = flags.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(c).alias(c) for c in ["is_header", "is_short", "is_late", "no_carrier", "body_date"]],
    )
    return per_line.groupBy("src_file").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("is_header"), F.col("copies")).otherwise(F.lit(0)))
        .cast("bigint").alias("header_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        F.count_if(F.col("is_short")).alias("short_lines"),
        F.count_if(F.col("is_late")).alias("late_lines"),
        F.count_if(F.col("no_carrier")).alias("missing_carrier_lines"),
        F.min("body_date").alias("first_date"),
        F.max("body_date").alias("last_date"),
    )


def _flight_versions(raw: DataFrame, *extra: str) -> DataFrame:
    """Accepted lines, one row per distinct line.

    De-duplication is an aggregate with map-side partial results, so even a
    line loaded a very large number of times collapses inside the map tasks
    before anything is shuffled.
    """
    lines = good_lines(raw).select(*FLIGHT_KEY, *LINE_KEY, *extra)
    if not extra:
        return lines.distinct()
    return lines.groupBy(*FLIGHT_KEY, *LINE_KEY).agg(*[F.first(c).alias(c) for c in extra])


def late_reported_flights(raw: DataFrame) -> DataFrame:
    """Flights whose first file reports a later month than the flight's."""
    versions = _flight_versions(raw)
    first = versions.groupBy(*FLIGHT_KEY).agg(F.min("src_file").alias("first_src_file"))
    months_late = _months(file_month("first_src_file")) - _months(F.col("fl_date"))
    return first.select(
        *FLIGHT_KEY, "first_src_file", months_late.cast("int").alias("months_late")
    ).filter(F.col("months_late") >= 1)


def flight_corrections(raw: DataFrame) -> DataFrame:
    """Flights reported on two or more distinct lines, first and last
    version's file and arrival delay."""
    versions = _flight_versions(raw, "arr_delay")
    version = F.struct("src_file", "src_line", "arr_delay")
    agg = versions.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_last"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        *FLIGHT_KEY,
        "versions",
        F.col("_first.src_file").alias("first_src_file"),
        F.col("_last.src_file").alias("last_src_file"),
        F.col("_first.arr_delay").alias("first_arr_delay"),
        F.col("_last.arr_delay").alias("last_arr_delay"),
    )
