"""Traffic reports: movements by place and period, routes, airport totals.

Movements count both ends of a flight.  Instead of aggregating departures and
arrivals separately and joining them, each flight is turned into two rows
(one per end, tagged) and aggregated once with conditional counts: a single
shuffle, with map-side partial aggregation that also absorbs hub skew (a hub
with a tenth of all rows still sends one partial row per map task and key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.columns import undirected_pair


def flight_ends(flights: DataFrame, origin_col: str, dest_col: str, *keep: str) -> DataFrame:
    """Two rows per flight: (place, is_departure, *keep) for each end."""
    ends = F.array(
        F.struct(F.col(origin_col).alias("place"), F.lit(True).alias("is_departure")),
        F.struct(F.col(dest_col).alias("place"), F.lit(False).alias("is_departure")),
    )
    return flights.select(*keep, F.inline(ends))


def movements(
    flights: DataFrame,
    origin_col: str,
    dest_col: str,
    period_cols: list[str],
    place_name: str,
    require_both: bool = True,
) -> DataFrame:
    """Departures, arrivals and their sum per place and period.

    With ``require_both`` only (place, period) cells with at least one
    departure and one arrival are kept.
    """
    counted = (
        flight_ends(flights, origin_col, dest_col, *period_cols)
        .groupBy(F.col("place").alias(place_name), *period_cols)
        .agg(
            F.count_if(F.col("is_departure")).alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
    )
    if require_both:
        counted = counted.filter((F.col("departures") >= 1) & (F.col("arrivals") >= 1))
    return counted.withColumn("movements", F.col("departures") + F.col("arrivals"))


def city_traffic_by_month(flights: DataFrame) -> DataFrame:
    """Movements per city name and month index (flights carry month_index)."""
    return movements(
        flights, "origin_city_name", "dest_city_name", ["month_index"], "city"
    ).select("city", "month_index", "departures", "arrivals", "movements")


def airport_traffic_by_day(flights: DataFrame) -> DataFrame:
    """Movements per airport code and date, airport-days served both ways."""
    return movements(flights, "origin", "dest", ["fl_date"], "airport").select(
        "airport", "fl_date", "departures", "arrivals", "movements"
    )


def airport_monthly_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport code and month index,
    one-way months included (flights carry month_index)."""
    return movements(
        flights, "origin", "dest", ["month_index"], "airport", require_both=False
    ).select("airport", "month_index", "departures", "arrivals", "movements")


def flights_per_day(flights: DataFrame) -> DataFrame:
    return flights.groupBy("fl_date").agg(F.count(F.lit(1)).alias("flights"))


def departure_blocks_by_month(flights: DataFrame) -> DataFrame:
    return flights.groupBy("dep_time_blk", "month_index").agg(
        F.count(F.lit(1)).alias("flights")
    )


def busiest_routes(flights: DataFrame) -> DataFrame:
    """Flights per directed airport-id pair, one row per code pair it used.

    The per-code aggregate is tiny (routes x code variants), so the window
    that spreads the id-pair total over its code rows runs on aggregated
    data only.
    """
    ids = ["origin_airport_id", "dest_airport_id"]
    per_codes = flights.groupBy(*ids, "origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*ids))
    return (
        per_codes.select(*ids, "origin", "dest", total.alias("flights"))
        .orderBy(F.desc("flights"), *ids, "origin", "dest")
    )


def with_undirected_route(flights: DataFrame) -> DataFrame:
    a, b = undirected_pair("origin", "dest")
    return flights.withColumn("airport_a", a).withColumn("airport_b", b)


def routes_by_month(flights: DataFrame) -> DataFrame:
    """Flights per undirected code pair and month index."""
    return (
        with_undirected_route(flights)
        .groupBy("airport_a", "airport_b", "month_index")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def top_per_group(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group; ties all kept.

    Used after an aggregation, so groups hold one row per entity and period.
    """
    best = F.max(measure).over(Window.partitionBy(*group))
    return df.withColumn("_best", best).filter(F.col(measure) == F.col("_best")).drop("_best")


def monthly_busiest_route(flights: DataFrame) -> DataFrame:
    return top_per_group(routes_by_month(flights), ["month_index"], "flights").select(
        "month_index", "airport_a", "airport_b", "flights"
    )


def busiest_city_per_month(city_traffic: DataFrame) -> DataFrame:
    return top_per_group(city_traffic, ["month_index"], "movements").select(
        "month_index", "city", "movements"
    )


def busiest_airport_per_day(airport_days: DataFrame) -> DataFrame:
    return top_per_group(airport_days, ["fl_date"], "movements").select(
        "fl_date", "airport", "movements"
    )


def most_common_departure_block_per_month(flights: DataFrame) -> DataFrame:
    return top_per_group(
        departure_blocks_by_month(flights), ["month_index"], "flights"
    ).select("month_index", "dep_time_blk", "flights")


def airport_totals(flights: DataFrame) -> DataFrame:
    """All-time departures, arrivals and their sum per airport code."""
    return movements(flights, "origin", "dest", [], "airport", require_both=False).select(
        "airport",
        F.col("departures").alias("origin_count"),
        F.col("arrivals").alias("dest_count"),
        F.col("movements").alias("total_flights"),
    )


def repair_airport_totals(totals: DataFrame) -> DataFrame:
    """Totals read back from a file: missing counts become 0, the total is
    recomputed, and header text read as an airport is removed."""
    origin = F.coalesce(F.col("origin_count").cast("bigint"), F.lit(0).cast("bigint"))
    dest = F.coalesce(F.col("dest_count").cast("bigint"), F.lit(0).cast("bigint"))
    return totals.filter(~F.col("airport").isin("ORIGIN", "DEST")).select(
        "airport",
        origin.alias("origin_count"),
        dest.alias("dest_count"),
        (origin + dest).alias("total_flights"),
    )


def airport_locations(totals: DataFrame, airports: DataFrame) -> DataFrame:
    """Totals joined to the airport list; a code listed twice gives two rows.

    The airport list is a dimension; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    dim = airports.select(
        F.col("airport_code").alias("airport"), "airport_name", "city", "latitude", "longitude"
    )
    return totals.join(dim, "airport", "inner").select(
        "airport", "airport_name", "city", "latitude", "longitude",
        "origin_count", "dest_count", "total_flights",
    )


def origin_only_airports(flights: DataFrame) -> DataFrame:
    """Codes that depart but never arrive.

    One pass over both ends with per-code counts, instead of two distinct
    scans and an anti join.
    """
    totals = airport_totals(flights)
    return totals.filter(F.col("dest_count") == 0).select("airport")


def dest_only_airports(flights: DataFrame) -> DataFrame:
    """Codes that arrive but never depart."""
    totals = airport_totals(flights)
    return totals.filter(F.col("origin_count") == 0).select("airport")


def distinct_airport_counts(flights: DataFrame) -> DataFrame:
    """Exact distinct origins, destinations, airports and directed routes.

    One pass: the flights are reduced to distinct routes, each route is
    turned into its two tagged ends, and a single aggregate counts the
    distinct values of each kind.
    """
    routes = flights.select("origin", "dest").distinct()
    ends = routes.select(
        "origin", "dest",
        F.inline(F.array(
            F.struct(F.col("origin").alias("code"), F.lit(True).alias("is_origin")),
            F.struct(F.col("dest").alias("code"), F.lit(False).alias("is_origin")),
        )),
    )
    return ends.agg(
        F.count_distinct(F.when(F.col("is_origin"), F.col("code"))).alias("origins"),
        F.count_distinct(F.when(~F.col("is_origin"), F.col("code"))).alias("dests"),
        F.count_distinct("code").alias("airports"),
        F.count_distinct("origin", "dest").alias("routes"),
    )
