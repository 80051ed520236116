"""From raw on-time lines to typed lines and current flights.

A raw line is text as delivered.  Header lines are data here (each file's
first line), some lines end early (short lines), some were loaded twice, and
a flight can be reported again in a later file with corrected arrival
figures.  The *current* version of a flight is its line with the greatest
``(src_file, src_line)``.

Scale: selecting current versions is one hash shuffle on the flight key,
which has about one row per flight, so no key is hot even when one airport
or carrier holds a large share of all rows.  The window's row-number filter
lets Spark keep only the best row per key inside each map task before the
shuffle, and column pruning passes through it, so a report that needs three
columns shuffles only those (plus key and ordering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.columns import (
    lenient_double,
    lenient_int,
    month_index,
    null_if_text_null,
    parse_flight_date,
)
from aerotrace.schema import FLIGHT_COLUMNS, FLIGHT_KEY, LINE_KEY

# The flight key with the date last.  Sorted by it, the days of one service stand together.
# They share airports, names and times, so their rows compress well in a shuffle.
BY_SERVICE = ["fl_num", "unique_carrier", "origin", "fl_date"]

# Lines that one task compares for repeats.
LINES_PER_TASK = 500_000

SHORT_LINE = "short_line"
BAD_DATE = "bad_date"


def is_header_line() -> Column:
    """A file header read as data: its year field holds the column name."""
    return F.col("year").eqNullSafe(F.lit("YEAR"))


def typed_columns(raw: DataFrame) -> list[Column]:
    """Typed flight fields from the text fields (see ``FLIGHT_COLUMNS``)."""
    cols: list[Column] = []
    for name, kind in FLIGHT_COLUMNS.items():
        if name == "fl_date":
            c = parse_flight_date("fl_date")
        elif name == "carrier":
            c = null_if_text_null("carrier")
        elif name in ("src_file", "src_line"):
            c = F.col(name)
        elif kind == "int":
            c = lenient_int(name)
        elif kind == "double":
            c = lenient_double(name)
        else:
            c = F.col(name)
        cols.append(c.alias(name))
    return cols


def parse_lines(raw: DataFrame) -> DataFrame:
    """Every non-header line with typed fields and its rejection reason.

    ``reject_reason`` is 'short_line' when the line ended before its arrival
    time block, 'bad_date' when the flight date is not a real day in one of
    the two known layouts, and null for a good line.  ``year`` and ``month``
    are the typed text fields; ``arr_delay`` is kept for delay statistics.
    """
    reason = F.when(F.col("arr_time_blk").isNull(), F.lit(SHORT_LINE)).when(
        parse_flight_date("fl_date").isNull(), F.lit(BAD_DATE)
    )
    return raw.filter(~is_header_line()).select(
        lenient_int("year").alias("year"),
        lenient_int("month").alias("month"),
        *typed_columns(raw),
        lenient_double("arr_delay").alias("arr_delay"),
        reason.alias("reject_reason"),
    )


def good_lines(raw: DataFrame) -> DataFrame:
    """Typed lines that ingestion accepts; repeated lines are still present."""
    return parse_lines(raw).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct rejected line: src_file, src_line, reason."""
    return (
        parse_lines(raw)
        .filter(F.col("reject_reason").isNotNull())
        .select("src_file", "src_line", F.col("reject_reason").alias("reason"))
        .distinct()
    )


def distinct_lines(lines: DataFrame, count: int) -> DataFrame:
    """Drop lines loaded twice, of about ``count`` lines.

    Rows equal in (src_file, src_line) are copies of one line, so removing
    whole-row duplicates keeps exactly one row per line.  A whole-row
    distinct is a hash aggregate on the columns with no buffers; keeping "any
    one row per key" would need sort-based aggregation over string buffers.

    A task holds its distinct lines in memory, and nearly all lines are
    distinct, so the number of tasks follows the number of lines.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, count // LINES_PER_TASK + 1)
    return lines.repartition(tasks, *LINE_KEY).distinct()


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` values.

    Rows tied on ``order`` are copies, so which one survives does not
    matter.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_flights(raw: DataFrame, further: dict[str, Column] | None = None,
                    key: list[str] = FLIGHT_KEY) -> DataFrame:
    """One row per flight from its most recent line (``FLIGHT_KEY``), with
    ``further`` columns of that line by name.  Lines are sorted by ``key``, the
    flight key in any order, before they are shuffled.

    Header and short lines are dropped before the search for the latest
    version.  Lines whose date cannot be read are dropped after it: their
    null date makes them flights of their own, so they never displace a
    real version, and testing them above the window keeps the date parsed
    once per line (a filter below would be pushed down and parse it a
    second time).  The plain ``rank = 1`` conjunct lets Spark keep only the
    best row per key inside each map task.
    """
    lines = raw.filter(~is_header_line() & F.col("arr_time_blk").isNotNull()).select(
        lenient_int("year").alias("year"),
        lenient_int("month").alias("month"),
        *typed_columns(raw),
        lenient_double("arr_delay").alias("arr_delay"),
        *(column.alias(name) for name, column in (further or {}).items()),
    )
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in LINE_KEY])
    rank = F.col("_version_rank")
    dated = F.when(F.col("fl_date").isNull(), F.lit(False)).otherwise(rank == 1)
    return (
        lines.withColumn("_version_rank", F.row_number().over(w))
        .filter((rank == 1) & dated)
        .drop("_version_rank")
    )


def with_month_index(flights: DataFrame) -> DataFrame:
    return flights.withColumn("month_index", month_index("fl_date"))


def in_study_years(flights: DataFrame, first: int = 2014, last: int = 2016) -> DataFrame:
    """Flights dated in the study years (inclusive)."""
    return flights.filter(F.year("fl_date").between(first, last))


def known_carrier(flights: DataFrame) -> DataFrame:
    """Flights whose carrier is present; '' is kept as a carrier of its own."""
    return flights.filter(F.col("carrier").isNotNull())


def current_flight_table(raw: DataFrame) -> DataFrame:
    """The current flights with the documented column order."""
    return current_flights(raw, key=BY_SERVICE).select(*FLIGHT_COLUMNS.keys())
