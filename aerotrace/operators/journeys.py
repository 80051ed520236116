"""How soon airports can be reached by the timetable of one day.

All flights of a day are read once in order of departure.  A flight can be taken from
every airport whose travellers are at its origin in time, so one step updates the
arrival times from all airports at once.  Days are independent groups.  Flights that
leave at the same minute on the same route are reduced to the earliest arrival before
they are grouped, so a day's group is bounded by the timetable, not by the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.operators.connections import SHORTEST, clock_minutes

# Travellers start from so many airports at a time, which bounds a task's memory.
SOURCES_AT_ONCE = 2000
DAY_MINUTES = 1440

ARRIVALS = "fl_date date, source string, target string, arrival int"


def day_timetable(flights: DataFrame) -> DataFrame:
    """``departs`` and the earliest ``arrives`` per day, route and minute, in minutes
    after the day's midnight.  An arrival at an earlier clock time than the departure is
    on the next day.  Flights without a scheduled time are left out."""
    departs, arrives = clock_minutes("crs_dep_time"), clock_minutes("crs_arr_time")
    timed = flights.select(
        "fl_date", "origin", "dest", departs.cast("int").alias("departs"),
        (arrives + F.when(arrives < departs, DAY_MINUTES).otherwise(0)).cast("int").alias("arrives"))
    return timed.dropna().groupBy("fl_date", "origin", "dest", "departs").agg(F.min("arrives").alias("arrives"))


def scan_day(origins: np.ndarray, dests: np.ndarray, departs: np.ndarray, arrives: np.ndarray,
             airports: int, sources: np.ndarray, change: int) -> np.ndarray:
    """Earliest arrival at each airport (rows) from each of ``sources`` (columns).

    Flights are numbered by airport and in order of departure.  Changing planes takes
    time, so whatever brings travellers to a flight has left before it.
    """
    never, always = np.iinfo(np.int32).max, -change - 1
    reached = np.full((airports, len(sources)), never, np.int32)
    reached[sources, np.arange(len(sources))] = always
    for origin, dest, leaves, lands in zip(origins, dests, departs, arrives):
        in_time = reached[origin] <= leaves - change
        reached[dest][in_time] = np.minimum(reached[dest][in_time], lands)
    return reached


def earliest_arrivals(flights: DataFrame, change: int = SHORTEST) -> DataFrame:
    """Per day and pair of different airports with a journey: the earliest scheduled
    ``arrival``, in minutes after the day's midnight.

    A journey is one or more flights of the day, each leaving at least ``change`` minutes
    after the one before has arrived.
    """
    def one_day(day: pa.Table) -> pa.Table:
        day = day.sort_by("departs")
        codes = pa.chunked_array([*day["origin"].chunks, *day["dest"].chunks]).combine_chunks().dictionary_encode()
        ends = codes.indices.to_numpy().reshape(2, -1)
        times = day["departs"].to_numpy(), day["arrives"].to_numpy()
        airports, tables = len(codes.dictionary), []
        for first in range(0, airports, SOURCES_AT_ONCE):
            sources = np.arange(first, min(first + SOURCES_AT_ONCE, airports))
            reached = scan_day(*(end.tolist() for end in (*ends, *times)), airports, sources, change)
            target, source = np.nonzero((reached >= 0) & (reached < np.iinfo(np.int32).max))
            tables.append(pa.table({
                "fl_date": pa.repeat(day["fl_date"][0], len(target)),
                "source": codes.dictionary.take(pa.array(source + first)), "target": codes.dictionary.take(pa.array(target)),
                "arrival": pa.array(reached[target, source], pa.int32())}))
        return pa.concat_tables(tables)

    return day_timetable(flights).groupBy("fl_date").applyInArrow(one_day, ARRIVALS)
