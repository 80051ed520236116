"""Approximate aggregates with bounded error and mergeable state.

Both are built-in sketch aggregates: map tasks build partial sketches that
are merged after the shuffle, so a skewed group (one carrier with a quarter
of all flights) costs one small sketch per task, not a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.operators.flights import known_carrier


def approx_distinct_routes_per_month(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (origin, dest) pairs per month.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    inside 5% of the exact count.
    """
    return flights.groupBy("month_index").agg(
        F.approx_count_distinct(F.struct("origin", "dest"), rsd).cast("double").alias("routes")
    )


def approx_quantiles(
    df: DataFrame,
    group: list[str],
    value_col: str,
    levels: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact count of non-null values and approximate quantiles.

    ``percentile_approx`` with ``accuracy`` A has a rank error of about
    n / A, so 10,000 gives 0.01% of n; each reported value is one of the
    group's values.
    """
    names = list(levels)
    qs = F.percentile_approx(F.col(value_col), [levels[n] for n in names], accuracy)
    agg = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    )
    return agg.select(
        *group, "n", *[F.col("_q").getItem(i).cast("double").alias(n) for i, n in enumerate(names)]
    )


def approx_arrival_delay_quantiles(flights: DataFrame) -> DataFrame:
    return approx_quantiles(
        known_carrier(flights), ["carrier"], "arr_delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
