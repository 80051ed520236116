"""Ingestion jobs and the all-reports batch entry point.

* ``ingest_ontime``: typed, de-duplicated lines, written partitioned by
  year and month (``write_flights_table``).
* ``quarantine_bad_lines``: the lines ingestion rejects, with the reason.
* ``current_flights``: one row per flight, latest version.
* ``file_validation_report``, ``late_reported_flights``,
  ``flight_corrections``: checks on the delivered files.
* ``flight_reports_batch``: every batch report over one read of the input,
  each written as a CSV folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrace.operators import delays, flights as fl, lines, traffic
from aerotrace.schema import FLIGHT_COLUMNS, FLIGHT_KEY, LINE_KEY, ONTIME_TEXT_FIELDS
from aerotrace.session import ensure_checkpoint_dir
from aerotrace.sources import sinks
from aerotrace.sources.csv_lines import ontime_fields
from aerotrace.sources.tables import (
    geojson_points,
    load_airport_files,
    load_airports,
    load_ontime,
    load_ontime_lines,
)
from aerotrace.staging import keep, new_folder
from aerotrace.streaming.ontime_stream import OntimeMerger, StreamFolders

INGEST_COLUMNS = ["year", "month", *[c for c in FLIGHT_COLUMNS]]


def typed_flight_lines(raw: DataFrame) -> DataFrame:
    """Accepted lines, each once, typed (the ingested flights table)."""
    return fl.distinct_lines(fl.good_lines(raw), raw.count()).select(*INGEST_COLUMNS)


def ingest_ontime(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the flights table (see ``write_typed_lines``) to ``table_dir``, by
    default a new folder on shared storage, and return it."""
    return write_typed_lines(load_ontime(spark, tables_dir), table_dir or new_folder(spark, "flights-table"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the rejected lines to ``quarantine_dir``, by default a new folder on
    shared storage, and return them."""
    return write_rejected_lines(load_ontime(spark, tables_dir), quarantine_dir or new_folder(spark, "quarantine"))


def current_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.current_flight_table(load_ontime(spark, tables_dir))


def file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.file_validation_report(load_ontime(spark, tables_dir))


def late_reported_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.late_reported_flights(load_ontime(spark, tables_dir))


def flight_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.flight_corrections(load_ontime(spark, tables_dir))


def upsert_current_flights(raw: DataFrame, table_root: str) -> None:
    """Merge on-time lines (for example one month's file) into the current
    flights table kept under ``table_root``, on the flight key.

    Only the flight months the lines touch are rewritten; the latest
    version of each flight wins, so merging files one at a time in any
    order, or merging a file again, gives the same table as computing the
    current flights of all files at once.  A load that failed is finished by
    the next one.  The table is read back with
    ``streaming.ontime_stream.read_current_flights``.
    """
    OntimeMerger(StreamFolders(table_root)).merge(raw)


def write_typed_lines(raw: DataFrame, table_dir: str) -> DataFrame:
    """Write the accepted lines partitioned by year and month, so that later jobs
    prune by both, replacing earlier output; ``raw`` may hold any number of files."""
    typed = typed_flight_lines(raw)
    (
        typed.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(table_dir)
    )
    return raw.sparkSession.read.schema(typed.schema).parquet(table_dir).select(*typed.columns)


def write_rejected_lines(raw: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write file, line and reason of each rejected line, replacing earlier output."""
    rejected = fl.rejected_lines(raw)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return raw.sparkSession.read.schema(rejected.schema).parquet(quarantine_dir)


def write_flights_table(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write the typed lines and, apart from them, the rejected ones."""
    write_typed_lines(raw, table_dir)
    write_rejected_lines(raw, quarantine_dir)


def _batch_reports(flights: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    study = fl.in_study_years(flights)
    totals = traffic.airport_totals(flights)
    return {
        "city_traffic_by_month": traffic.city_traffic_by_month(study),
        "flights_per_day": traffic.flights_per_day(flights),
        "departure_blocks_by_month": traffic.departure_blocks_by_month(study),
        "flights_per_carrier": delays.flights_per_carrier(flights),
        "delayed_per_carrier": delays.delayed_per_carrier(flights),
        "on_time_per_carrier": delays.on_time_per_carrier(flights),
        "delay_cause_counts": delays.delay_cause_counts(flights),
        "delay_cause_minutes": delays.delay_cause_minutes(flights),
        "airport_traffic_by_day": traffic.airport_traffic_by_day(flights),
        "busiest_routes": traffic.busiest_routes(flights),
        "routes_by_month": traffic.routes_by_month(study),
        "route_delay_rate": delays.route_delay_rate(flights),
        "airport_delay_rate": delays.airport_delay_rate(flights),
        "airport_totals": totals,
        "airport_locations": traffic.airport_locations(totals, airports),
    }


def run_flight_reports(
    raw: DataFrame, airports: DataFrame, out_dir: str, parallel_reports: int = 4
) -> DataFrame:
    """Compute every batch report from one read of ``raw`` and write each to
    ``out_dir/<report>`` as CSV with a header (replacing earlier output).

    The current flights are computed once and kept as Parquet on shared
    storage, so each of the fifteen reports scans its own columns of that
    compact table instead of re-reading and re-de-duplicating the raw files.  Each report is
    small; it is cached, counted and written.  The reports are independent,
    so ``parallel_reports`` of them are submitted at a time from driver
    threads and share the cluster.  Airport locations are also written as
    GeoJSON Point features.  Returns (report, rows).
    """
    spark = raw.sparkSession
    needed = [
        "fl_date", "carrier", "origin", "dest", "origin_airport_id", "dest_airport_id",
        "origin_city_name", "dest_city_name", "dep_time_blk", "dep_del15", "arr_del15",
        "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
    ]
    flights = keep(fl.with_month_index(fl.current_flights(raw).select(*needed)), "current-flights")

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, report = item
        report = report.persist()
        rows = report.count()
        sinks.sink_csv(report, os.path.join(out_dir, name))
        if name == "airport_locations":
            sinks.sink_geojson_points(
                report, "longitude", "latitude", os.path.join(out_dir, "airport_locations_geojson")
            )
        report.unpersist()
        return name, rows

    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        counts = list(pool.map(write, _batch_reports(flights, airports).items()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def flight_reports_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``run_flight_reports`` on the tables in ``tables_dir``.

    Without ``out_dir`` the CSV folders go to ``flight_reports`` inside the
    session's shared checkpoint folder.
    """
    if out_dir is None:
        out_dir = os.path.join(ensure_checkpoint_dir(spark), "flight_reports")
    return run_flight_reports(load_ontime(spark, tables_dir), load_airports(spark, tables_dir), out_dir)


def airport_location_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport locations as GeoJSON Point features (one JSON text per row)."""
    totals = traffic.airport_totals(fl.current_flights(load_ontime(spark, tables_dir)))
    located = traffic.airport_locations(totals, load_airports(spark, tables_dir))
    return sinks.geojson_points(located, "longitude", "latitude").select(
        F.col("value").alias("feature")
    )


AIRPORT_PROPERTIES = T.StructType([T.StructField(name, T.StringType()) for name in ("Airport", "Name", "City")])


def load_airport_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports from delivered GeoJSON files, one row per feature."""
    return geojson_points(load_airport_files(spark, tables_dir), "document", AIRPORT_PROPERTIES).select(
        "file_name", "position", F.col("properties.Airport").alias("airport_code"),
        F.col("properties.Name").alias("airport_name"), F.col("properties.City").alias("city"),
        "longitude", "latitude")


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines under the same numbers as one with a
    smaller name: ``file_name``, ``first_name``.

    Files are compared by the number of lines and two sums of line hashes, which
    need no order.
    """
    sums = [F.sum(F.xxhash64("line_no", "line", F.lit(salt)).cast("decimal(38,0)")).alias(f"sum_{salt}")
            for salt in (1, 2)]
    files = lines.groupBy("file_name").agg(F.count("*").alias("held"), *sums)
    alike = Window.partitionBy("held", "sum_1", "sum_2")
    return files.withColumn("first_name", F.min("file_name").over(alike)).where(
        "file_name <> first_name").select("file_name", "first_name")


def deliver_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Turn delivered CSV lines (``file_name``, ``line_no``, ``line``) into current
    flights with ``reports``, the number of a flight's lines.

    Writes to ``out_dir``: ``flights``, ``quarantine`` (bad lines with file, line
    number and reason) and ``skipped_files`` (files delivered before).
    """
    spark = lines.sparkSession
    repeated_files(lines).write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    skipped = spark.read.schema("file_name string, first_name string").parquet(f"{out_dir}/skipped_files")
    fields = ontime_fields(lines.join(skipped, "file_name", "left_anti")).where(~fl.is_header_line())
    typed = fields.select(*fl.typed_columns(fields), "n_fields")
    reason = F.when(F.col("n_fields") != len(ONTIME_TEXT_FIELDS), "field_count").when(
        F.col("fl_date").isNull(), fl.BAD_DATE)
    judged = keep(typed.withColumn("reason", reason), "delivered-lines")
    judged.where("reason is not null").select("src_file", "src_line", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    flight = Window.partitionBy(*FLIGHT_KEY)
    counted = judged.where("reason is null").withColumn("reports", F.count("*").over(flight))
    flights = fl.latest_per_key(counted, FLIGHT_KEY, LINE_KEY).select(*FLIGHT_COLUMNS, "reports")
    flights.write.mode("overwrite").parquet(f"{out_dir}/flights")
    return spark.read.schema(flights.schema).parquet(f"{out_dir}/flights")


def load_delivered_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``deliver_files``, by default into a new folder on shared storage."""
    return deliver_files(load_ontime_lines(spark, tables_dir), out_dir or new_folder(spark, "delivered"))
