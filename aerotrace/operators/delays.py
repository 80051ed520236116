"""Delay reports per carrier, route and airport.

Each report is one aggregation with conditional counts and sums, so the
flights are shuffled once per report and the five delay causes never need
the chain of per-cause aggregates and joins a naive version would build.
Carrier is a skewed key (one carrier has about a quarter of all flights);
the partial aggregation before the shuffle reduces that to one row per map
task and carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.columns import positive_or_null, ratio
from aerotrace.operators.flights import known_carrier
from aerotrace.schema import DELAY_CAUSES


def flights_per_carrier(flights: DataFrame) -> DataFrame:
    return known_carrier(flights).groupBy("carrier").agg(F.count(F.lit(1)).alias("flights"))


def delayed_per_carrier(flights: DataFrame) -> DataFrame:
    return (
        known_carrier(flights)
        .filter(F.col("dep_del15") == 1)
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("delay_count"))
    )


def on_time_per_carrier(flights: DataFrame) -> DataFrame:
    return (
        known_carrier(flights)
        .filter(F.col("dep_del15") == 0)
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("not_delay_count"))
    )


def _all_null_dropped(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(F.coalesce(*[F.col(c) for c in cols]).isNotNull())


def delay_cause_counts(flights: DataFrame, keep_partial: bool = False) -> DataFrame:
    """Flights with minutes from each cause, per carrier.

    A zero count is null.  The NAS and carrier counts are reported only as a
    pair: unless both are at least 1, both are null (``keep_partial`` turns
    that off).  Carriers with five nulls are absent.
    """
    counts = known_carrier(flights).groupBy("carrier").agg(
        *[
            F.count_if(F.col(c) > 0).alias(f"{c}_count")
            for c in DELAY_CAUSES
        ]
    )
    cols = [f"{c}_count" for c in DELAY_CAUSES]
    nulled = [F.when(F.col(c) > 0, F.col(c)).alias(c) for c in cols]
    counts = counts.select("carrier", *nulled)
    if not keep_partial:
        both = F.col("nas_delay_count").isNotNull() & F.col("carrier_delay_count").isNotNull()
        counts = counts.withColumns(
            {
                "nas_delay_count": F.when(both, F.col("nas_delay_count")),
                "carrier_delay_count": F.when(both, F.col("carrier_delay_count")),
            }
        )
    return _all_null_dropped(counts, cols).select("carrier", *cols)


def delay_cause_minutes(flights: DataFrame) -> DataFrame:
    """Positive minutes per cause and carrier; a cause never seen is null."""
    sums = known_carrier(flights).groupBy("carrier").agg(
        *[F.sum(positive_or_null(c)).cast("bigint").alias(f"{c}_sum") for c in DELAY_CAUSES]
    )
    cols = [f"{c}_sum" for c in DELAY_CAUSES]
    return _all_null_dropped(sums, cols).select("carrier", *cols)


def carrier_delay_summary(flights: DataFrame) -> DataFrame:
    """Flights, late / on-time / unknown departures, rate and cause minutes."""
    minute_names = {
        "nas_delay": "nas_minutes",
        "carrier_delay": "carrier_minutes",
        "security_delay": "security_minutes",
        "weather_delay": "weather_minutes",
        "late_aircraft_delay": "late_aircraft_minutes",
    }
    agg = known_carrier(flights).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_del15") == 1).alias("delayed"),
        F.count_if(F.col("dep_del15") == 0).alias("on_time"),
        F.count_if(F.col("dep_del15").isNull()).alias("unknown"),
        *[
            F.coalesce(F.sum(positive_or_null(c)), F.lit(0)).cast("bigint").alias(name)
            for c, name in minute_names.items()
        ],
    )
    return agg.select(
        "carrier", "flights", "delayed", "on_time", "unknown",
        ratio("delayed", F.col("delayed") + F.col("on_time")).alias("delay_rate"),
        *minute_names.values(),
    )


def carrier_monthly_delay_rate(flights: DataFrame) -> DataFrame:
    """Per carrier and month index: flights, late and on-time departures,
    unknown flags and the late share among known flags (null when none)."""
    agg = known_carrier(flights).groupBy("carrier", "month_index").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_del15") == 1).alias("delayed"),
        F.count_if(F.col("dep_del15") == 0).alias("on_time"),
        F.count_if(F.col("dep_del15").isNull()).alias("unknown"),
    )
    return agg.select(
        "carrier", "month_index", "flights", "delayed", "on_time", "unknown",
        ratio("delayed", F.col("delayed") + F.col("on_time")).alias("delay_rate"),
    )


def route_delay_rate(flights: DataFrame) -> DataFrame:
    """Late-arrival share per directed code pair, among known flags."""
    agg = flights.groupBy("origin", "dest").agg(
        F.count_if(F.col("arr_del15") == 1).alias("delay_count"),
        F.count("arr_del15").alias("flights"),
    )
    return (
        agg.filter(F.col("delay_count") >= 1)
        .select("origin", "dest", ratio("delay_count", "flights").alias("delay_rate"),
                "delay_count", "flights")
        .orderBy(F.desc("delay_rate"), "origin", "dest")
    )


def airport_delay_rate(flights: DataFrame, denominator: str = "all") -> DataFrame:
    """Late-departure share per origin airport.

    ``denominator='all'`` divides by every departure, unknown flags
    included; ``'known'`` only by departures with a flag.  Airports with
    only unknown flags are absent.
    """
    agg = flights.groupBy(F.col("origin").alias("airport")).agg(
        F.count_if(F.col("dep_del15") == 1).alias("delayed"),
        F.count(F.lit(1)).alias("departures"),
        F.count("dep_del15").alias("known"),
    )
    denom = "departures" if denominator == "all" else "known"
    return (
        agg.filter(F.col("known") >= 1)
        .select("airport", ratio("delayed", denom).alias("delay_rate"), "delayed",
                F.col(denom).alias("departures"))
        .orderBy(F.desc("delay_rate"), "airport")
    )
