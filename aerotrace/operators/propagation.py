"""Delay that an aircraft hands on from one flight to its later ones.

An aircraft's flights form a chain while each leaves from where the one before landed,
within ``LONGEST_STOP`` minutes.  A flight can pass on at most the delay that both it
arrived with and the next one left with; further down the chain the smallest of these
links counts.  A link of no delay ends what is handed on, so only unbroken runs of late
links are looked at together: a few flights, even for an aircraft with a long history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.operators.connections import with_times
from aerotrace.schema import FLIGHT_KEY

LONGEST_STOP = 720


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Per flight: ``handed_on``, the minutes of delay it passed on, summed over the later
    flights of its chain, and ``flights_hit``, how many of them got any.

    Needs ``tail_num``, ``dep_delay``, ``arr_delay`` and the scheduled times; flights that
    lack one of them are left out, and chains run past them.
    """
    timed = with_times(flights, "unique_carrier", "fl_num", "tail_num").where("tail_num <> ''").dropna(
        subset=["departs", "arrives", "dep_delay", "arr_delay"])
    order = ["departs", "unique_carrier", "fl_num", "origin"]
    aircraft = Window.partitionBy("tail_num").orderBy(*order)
    before = lambda name: F.lag(name).over(aircraft)
    goes_on = (before("dest") == F.col("origin")) & (
        (F.col("departs") - before("arrives")).between(0, LONGEST_STOP))
    # What the flight before can pass to this one; null where no delay comes in.
    taken = F.when(goes_on, F.least(before("arr_delay"), "dep_delay"))
    linked = timed.withColumn("taken", taken).withColumn("taken", F.when(F.col("taken") > 0, F.col("taken")))
    runs = linked.withColumn("run", F.count_if(F.col("taken").isNull()).over(
        aircraft.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    later = Window.partitionBy("tail_num", "run").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    none = F.struct(F.lit(float("inf")).alias("least"), F.lit(0.0).alias("total"))
    add = lambda so_far, link: F.struct(
        F.least(so_far["least"], link).alias("least"), (so_far["total"] + F.least(so_far["least"], link)).alias("total"))
    return runs.withColumn("links", F.collect_list("taken").over(later)).select(
        *FLIGHT_KEY, F.aggregate("links", none, add, lambda end: end["total"]).alias("handed_on"),
        F.size("links").cast("bigint").alias("flights_hit"))
