"""Onward connections that the timetable offers, and those that delays break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.columns import ratio

# Minutes between a scheduled arrival and a departure that passengers can reach.
SHORTEST, LONGEST = 45, 180


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes since midnight of a clock time 'hhmm', up to '2400'."""
    number = F.col(hhmm).try_cast("int") if isinstance(hhmm, str) else hhmm.try_cast("int")
    return F.floor(number / 100) * 60 + number % 100


def with_times(flights: DataFrame, *further: str) -> DataFrame:
    """Route, ``further`` columns, and scheduled and actual departure and arrival in minutes since 1970, from
    ``crs_dep_time``, ``crs_arr_time``, ``dep_delay`` and ``arr_delay``.  An
    arrival at an earlier clock time than the departure is on the next day."""
    departs, arrives = clock_minutes("crs_dep_time"), clock_minutes("crs_arr_time")
    midnight = F.unix_date("fl_date").cast("long") * 1440
    return flights.select(
        "fl_date", "origin", "dest", *further,
        (midnight + departs).alias("departs"),
        (midnight + arrives + F.when(arrives < departs, 1440).otherwise(0)).alias("arrives"),
        "dep_delay", "arr_delay",
    )


def broken_connections(flights: DataFrame) -> DataFrame:
    """Per airport and month: ``connections``, ``broken`` and ``broken_share``.

    Arrivals meet departures by airport and stretch of time.  A stretch is as long
    as the connection window, so an arrival's window lies in two of them, and a
    busy airport's flights spread over many join keys.
    """
    timed = with_times(flights)
    stretch = LONGEST - SHORTEST
    first = F.floor((F.col("arrives") + SHORTEST) / stretch)
    arriving = timed.select(
        F.col("dest").alias("airport"), F.col("origin").alias("from_airport"), "arrives",
        (F.col("arrives") + F.col("arr_delay")).alias("arrived"),
        F.explode(F.array(first, first + 1)).alias("stretch"))
    leaving = timed.select(
        F.col("origin").alias("airport"), F.col("dest").alias("to_airport"), "departs",
        (F.col("departs") + F.col("dep_delay")).alias("departed"),
        F.trunc("fl_date", "month").alias("month"), F.floor(F.col("departs") / stretch).alias("stretch"))
    offered = arriving.join(leaving, ["airport", "stretch"]).where(
        (F.col("departs") - F.col("arrives")).between(SHORTEST, LONGEST)
        & (F.col("to_airport") != F.col("from_airport")))
    missed = F.coalesce(F.col("arrived") > F.col("departed"), F.lit(True))
    return offered.groupBy("airport", "month").agg(
        F.count("*").alias("connections"), F.count_if(missed).alias("broken"),
    ).withColumn("broken_share", ratio("broken", "connections"))
