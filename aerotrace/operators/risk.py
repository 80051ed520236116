"""The chance that a flight that has taken off arrives late."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.operators.connections import clock_minutes

# Beyond these delays the outcome is certain, and longer ones tell no more.
LEAST_DELAY, MOST_DELAY = -30, 90
USUAL_TAXI_OUT = 15
FEATURES = ["delay", "long_delay", "taxi_out", "duration", "hour"]


def known_at_takeoff(flights: DataFrame) -> DataFrame:
    """Departed flights with what is known of them when they leave the ground."""
    delay = F.greatest(F.lit(LEAST_DELAY), F.least(F.lit(MOST_DELAY), F.col("dep_delay")))
    numbers = {
        "delay": delay,
        "long_delay": F.greatest(F.lit(0), delay - 30),
        "taxi_out": F.least(F.lit(120), F.coalesce("taxi_out", F.lit(USUAL_TAXI_OUT))),
        "duration": F.coalesce("crs_elapsed_time", F.lit(0)),
        "hour": F.coalesce(clock_minutes("crs_dep_time") / 60, F.lit(12)),
    }
    return flights.where("dep_delay is not null").select(
        "fl_date", "unique_carrier", "fl_num", "origin", F.col("arr_del15").alias("late"),
        *(number.cast("double").alias(name) for name, number in numbers.items()))


def fit_late_arrivals(departed: DataFrame) -> PipelineModel:
    """Logistic regression on flights whose arrival is known."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="late", regParam=1e-5, maxIter=60),
    ]).fit(departed.where("late is not null"))


def late_arrival_risk(model: PipelineModel, departed: DataFrame) -> DataFrame:
    """``probability`` of a late arrival.  Rounding removes what the order of
    summation changes from run to run."""
    chance = F.round(vector_to_array("probability").getItem(1), 6)
    return model.transform(departed).select(
        "fl_date", "unique_carrier", "fl_num", "origin", "late", chance.alias("probability"))
