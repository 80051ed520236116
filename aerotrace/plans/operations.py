"""Jobs on how flights run: late arrivals, broken connections, airport changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.functions.columns import lenient_double
from aerotrace.operators import connections, flights as fl, history, journeys, propagation, revisions, risk
from aerotrace.sources.tables import load_ontime
from aerotrace.staging import keep, new_folder

FIRST_SCORED = "2016-01-01"


def late_arrival_risk(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn from flights before 2016 and score those since.

    The fitted model is saved in ``model_dir``, or in a new folder on shared
    storage.
    """
    flights = fl.current_flights(load_ontime(spark, tables_dir), {
        "dep_delay": lenient_double("dep_delay"), "taxi_out": lenient_double("taxi_out"),
        "crs_elapsed_time": lenient_double("crs_elapsed_time"), "crs_dep_time": F.col("crs_dep_time")})
    departed = keep(risk.known_at_takeoff(flights), "departed")
    model = risk.fit_late_arrivals(departed.where(F.col("fl_date") < FIRST_SCORED))
    model.write().overwrite().save(model_dir or new_folder(spark, "late-arrival-model"))
    return risk.late_arrival_risk(model, departed.where(F.col("fl_date") >= FIRST_SCORED))


def broken_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections offered and broken, per airport and month."""
    return connections.broken_connections(fl.current_flights(load_ontime(spark, tables_dir), {
        "dep_delay": lenient_double("dep_delay"), "crs_dep_time": F.col("crs_dep_time"),
        "crs_arr_time": F.col("crs_arr_time")}))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon each airport can be reached from each other one, for every day."""
    return journeys.earliest_arrivals(fl.current_flights(load_ontime(spark, tables_dir), {
        name: F.col(name) for name in ("crs_dep_time", "crs_arr_time")}, key=fl.BY_SERVICE))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of delay that each flight's aircraft handed on to its later flights."""
    return propagation.delay_propagation(fl.current_flights(load_ontime(spark, tables_dir), {
        "dep_delay": lenient_double("dep_delay"), "tail_num": F.col("tail_num"),
        "crs_dep_time": F.col("crs_dep_time"), "crs_arr_time": F.col("crs_arr_time")}))


def monthly_delay_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's figures were after each month of files."""
    return revisions.monthly_revisions(fl.good_lines(load_ontime(spark, tables_dir)))


def airport_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes, cities and states of each airport over time."""
    return history.airport_history(fl.current_flights(load_ontime(spark, tables_dir), {
        name: F.col(name) for name in ("origin_state_abr", "dest_state_abr")}))
