"""Writers round-trip, the stream merge is idempotent and order-free, and
plans stay on the JVM with pruned, filtered scans."""

import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from aerotrace.operators import flights as fl
from aerotrace.plans import ingest, network, reports, series
from aerotrace.schema import ONTIME_RAW_SCHEMA, ONTIME_TEXT_FIELDS
from aerotrace.sources.tables import load_ontime
from aerotrace.streaming.unreported_flights import start_unreported_flights


def test_flights_table_write(spark, small_dir, scratch):
    raw = load_ontime(spark, small_dir)
    table, quarantine = os.path.join(scratch, "flights"), os.path.join(scratch, "quarantine")
    ingest.write_flights_table(raw, table, quarantine)
    back = spark.read.parquet(table)
    assert back.count() == ingest.typed_flight_lines(raw).count()
    assert {"year", "month"} <= set(back.columns)
    assert os.path.isdir(os.path.join(table, "year=2015"))
    assert spark.read.parquet(quarantine).count() == fl.rejected_lines(raw).count()


def test_batch_reports_write_every_report(spark, small_dir, scratch):
    out = ingest.flight_reports_batch(spark, small_dir, scratch)
    counts = dict(out.collect())
    assert len(counts) == 15
    assert counts == {name: getattr(reports, name)(spark, small_dir).count() for name in counts}
    back = spark.read.option("header", "true").csv(os.path.join(scratch, "flights_per_day"))
    assert back.count() == counts["flights_per_day"]
    assert os.path.isdir(os.path.join(scratch, "airport_locations_geojson"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_evaluation(spark, small_dir):
    jobs = [
        reports.busiest_routes, reports.city_traffic_by_month, reports.carrier_delay_summary,
        series.airport_rolling_mean, series.airport_decomposition, network.assign_airport_states,
        network.route_graph_vertices, ingest.file_validation_report,
    ]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(reports.flights_per_carrier(spark, small_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "Not(EqualNullSafe(year,YEAR))" in pushed and "IsNotNull(arr_time_blk)" in pushed
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "carrier" in read and "dest_city_name" not in read and "taxi_out" not in read


def test_two_shuffles_for_a_carrier_report(spark, small_dir):
    plan = _plan(reports.flights_per_carrier(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan


def test_every_batch_job_reads_the_raw_lines_once(spark, small_dir):
    jobs = [
        series.airport_decomposition, series.network_low_weeks, series.network_log_traffic,
        network.graph_sizes, network.state_contracted_graph, network.route_graph_export,
        reports.distinct_airport_counts, reports.busiest_routes, reports.routes_by_month_wide,
    ]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        assert plan.count("ontime.parquet") <= 1, job.__name__


def _flight(number, delay, file):
    """A made-up complete line for the test."""
    fields = dict.fromkeys(ONTIME_TEXT_FIELDS, "") | {
        "year": "2015", "month": "1", "fl_date": "2015-01-05", "unique_carrier": "AA", "carrier": "AA",
        "fl_num": str(number), "origin": "AAA", "dest": "BBB", "arr_time_blk": "0800-0859", "arr_delay_new": delay,
    }
    return (*(fields[name] for name in ONTIME_TEXT_FIELDS), file, number)


def test_a_large_month_is_written_by_several_tasks(spark, small_dir, scratch):
    raw = load_ontime(spark, small_dir)
    with_small_parts = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300b",
                        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "300b"}
    for name, value in with_small_parts.items():
        spark.conf.set(name, value)
    try:
        ingest.write_flights_table(raw, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    finally:
        for name in with_small_parts:
            spark.conf.unset(name)
    files = os.listdir(os.path.join(scratch, "t", "year=2015", "month=7"))
    assert sum(name.endswith(".parquet") for name in files) > 1


def test_tasks_that_drop_repeated_lines_follow_the_number_of_lines(spark):
    lines = spark.range(300).selectExpr("concat('otp_', id % 3) as src_file", "id as src_line", "'x' as carrier")
    once = fl.distinct_lines(lines.union(lines), 40 * fl.LINES_PER_TASK)
    assert once.count() == 300
    assert once.rdd.getNumPartitions() > 40


def test_the_watch_keeps_one_row_for_a_flight_however_often_reported(spark, scratch):
    flights = spark.createDataFrame(
        [("2015-01-05", "AA", number, "AAA") for number in range(3)],
        "fl_date string, unique_carrier string, fl_num int, origin string").withColumn("fl_date", F.to_date("fl_date"))
    flights.write.parquet(f"{scratch}/timetable")
    reports = [_flight(number, "5.00", "otp_2015_01_000.csv") for number in (0, 1)] * 20
    spark.createDataFrame(reports, ONTIME_RAW_SCHEMA).write.parquet(f"{scratch}/inbox")
    query = start_unreported_flights(
        spark.readStream.schema(flights.schema).parquet(f"{scratch}/timetable"),
        spark.readStream.schema(ONTIME_RAW_SCHEMA).parquet(f"{scratch}/inbox"), scratch, available_now=True)
    query.awaitTermination()
    held = [sum(state["numRowsTotal"] for state in json.loads(progress.json)["stateOperators"])
            for progress in query.recentProgress]
    assert max(held) == 3
