"""List scheduled flights that no on-time file has reported in time.

Two streams meet: the timetable as it is published, and the on-time files as they
arrive.  Both are counted per flight, so Spark's state holds one small row for a flight,
however often it is reported.  Files say which month they report, and the stream's clock
follows them: when it has passed a flight's deadline, no file in time can come any more,
and a flight without a report is listed.

The clock stays ``LATE_FILES`` behind the newest file, since files may arrive in any
order within that time.  State holds only flights whose deadline is ahead of the clock,
whatever the age of the stream.  The slower of the two streams sets the clock, so
the timetable must go on being published, and each part before its flights' deadlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotrace.functions.columns import file_month, lenient_int, parse_flight_date
from aerotrace.schema import FLIGHT_KEY

# A file of the flight's month or of the month after is in time.
MONTHS_IN_TIME = 1
LATE_FILES = "31 days"


def reports_of(lines: DataFrame) -> DataFrame:
    """The flight that each accepted on-time line reports, and the month of its file
    (``reported``)."""
    return lines.where("not (year <=> 'YEAR') and arr_time_blk is not null").select(
        parse_flight_date("fl_date").alias("fl_date"), "unique_carrier", lenient_int("fl_num").alias("fl_num"), "origin",
        file_month("src_file").cast("timestamp").alias("reported")).where("fl_date is not null and reported is not null")


def unreported_flights(timetable: DataFrame, lines: DataFrame, late_files: str = LATE_FILES) -> DataFrame:
    """Stream of the flights of ``timetable`` (a stream with the columns of
    ``FLIGHT_KEY``) that ``lines`` (a stream of raw on-time lines) did not report by the
    month of their ``deadline``."""
    due = F.add_months(F.trunc("fl_date", "month"), MONTHS_IN_TIME).cast("timestamp")
    # A file of the deadline itself is in time, so the clock has to pass it.
    deadline = (due + F.expr("interval 1 millisecond")).alias("deadline")
    scheduled = timetable.select(*FLIGHT_KEY, deadline).withWatermark("deadline", late_files)
    reports = reports_of(lines).select("*", deadline, due.alias("due")).withWatermark("reported", late_files)
    in_time = F.col("reported").between(
        F.col("due") - F.expr(f"interval {31 * MONTHS_IN_TIME} days"), F.col("due"))
    # A flight with an unknown part in its key is not known to be the reported one.
    reports = reports.where(in_time).dropna(subset=FLIGHT_KEY)
    flight = [*FLIGHT_KEY, "deadline"]
    counted = scheduled.select(*flight, F.lit(1).alias("planned"), F.lit(0).alias("reports")).union(
        reports.select(*flight, F.lit(0), F.lit(1))).groupBy(*flight).agg(
        F.sum("planned").cast("int").alias("planned"), F.max("reports").alias("reports"))
    # One row for each time that the timetable lists the flight.
    return counted.where("reports = 0").select(
        *FLIGHT_KEY, F.col("deadline").cast("date").alias("deadline"),
        F.explode(F.array_repeat(F.lit(1), F.col("planned"))).alias("listed")).drop("listed")


def start_unreported_flights(timetable: DataFrame, lines: DataFrame, root: str,
                             available_now: bool = False) -> StreamingQuery:
    """Append the unreported flights to ``root``/unreported as Parquet.  A restart goes on
    from the progress kept beside it."""
    writer = unreported_flights(timetable, lines).writeStream.format("parquet").option(
        "checkpointLocation", f"{root}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{root}/unreported")
