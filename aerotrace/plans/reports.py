"""Batch traffic and delay reports as named jobs.

Each job takes a session and the folder holding the input tables, reads
what it needs with declared schemas, and returns a lazy DataFrame.  All of
them start from the current flights (one row per flight, latest version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.operators import delays, flights as fl, pivot, traffic
from aerotrace.sources.sinks import sink_csv
from aerotrace.sources.tables import load_airports, load_ontime, read_csv
from aerotrace.staging import new_folder


def current_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current flights with their month index (no year filter)."""
    return fl.with_month_index(fl.current_flights(load_ontime(spark, tables_dir)))


def study_period_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current flights dated 2014-2016, with month index 1..36."""
    return fl.in_study_years(current_flight_rows(spark, tables_dir))


def city_traffic_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.city_traffic_by_month(study_period_flights(spark, tables_dir))


def city_traffic_by_month_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = city_traffic_by_month(spark, tables_dir)
    return pivot.pivot_months(long, ["city"], "movements")


def busiest_city_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.busiest_city_per_month(city_traffic_by_month(spark, tables_dir))


def flights_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flights_per_day(current_flight_rows(spark, tables_dir))


def departure_blocks_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.departure_blocks_by_month(study_period_flights(spark, tables_dir))


def departure_blocks_by_month_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = departure_blocks_by_month(spark, tables_dir)
    return pivot.pivot_months(long, ["dep_time_blk"], "flights")


def most_common_departure_block_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.most_common_departure_block_per_month(study_period_flights(spark, tables_dir))


def flights_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.flights_per_carrier(current_flight_rows(spark, tables_dir))


def delayed_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delayed_per_carrier(current_flight_rows(spark, tables_dir))


def on_time_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.on_time_per_carrier(current_flight_rows(spark, tables_dir))


def delay_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_cause_counts(current_flight_rows(spark, tables_dir))


def delay_cause_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_cause_minutes(current_flight_rows(spark, tables_dir))


def carrier_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_delay_summary(current_flight_rows(spark, tables_dir))


def airport_traffic_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.airport_traffic_by_day(current_flight_rows(spark, tables_dir))


def busiest_airport_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.busiest_airport_per_day(airport_traffic_by_day(spark, tables_dir))


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.busiest_routes(current_flight_rows(spark, tables_dir))


def routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.routes_by_month(study_period_flights(spark, tables_dir))


def routes_by_month_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = routes_by_month(spark, tables_dir)
    return pivot.pivot_months(long, ["airport_a", "airport_b"], "flights")


def monthly_busiest_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.monthly_busiest_route(study_period_flights(spark, tables_dir))


def route_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.route_delay_rate(current_flight_rows(spark, tables_dir))


def airport_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.airport_delay_rate(current_flight_rows(spark, tables_dir))


def airport_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.airport_totals(current_flight_rows(spark, tables_dir))


def merged_airport_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish departures and arrivals per airport as two CSV tables with a header, and merge
    them as read back.  An airport that only one of them lists gets a 0 for the other."""
    flights = current_flight_rows(spark, tables_dir)
    counts = []
    for end in ("origin", "dest"):
        path = new_folder(spark, f"{end}-counts")
        sink_csv(flights.groupBy(F.col(end).alias("airport")).agg(F.count("*").alias(f"{end}_count")), path)
        counts.append(read_csv(spark, path, f"airport string, {end}_count bigint"))
    return traffic.repair_airport_totals(counts[0].join(counts[1], "airport", "full"))


def airport_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.airport_locations(
        airport_totals(spark, tables_dir), load_airports(spark, tables_dir)
    )


def origin_only_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.origin_only_airports(current_flight_rows(spark, tables_dir))


def dest_only_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.dest_only_airports(current_flight_rows(spark, tables_dir))


def distinct_airport_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.distinct_airport_counts(current_flight_rows(spark, tables_dir))


def carrier_monthly_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share per carrier and month of the study period."""
    return delays.carrier_monthly_delay_rate(study_period_flights(spark, tables_dir))


def airport_monthly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements per airport and month of the study period."""
    return traffic.airport_monthly_traffic(study_period_flights(spark, tables_dir))
