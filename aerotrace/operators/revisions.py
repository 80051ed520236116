"""How published monthly figures changed as later files came in.

A flight's figures change when a file brings its first line or a correction.  Each such
change adds the new line's figures and takes the old one's away, so what was known after
each file month is a running sum over a few rows per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.columns import file_month, ratio
from aerotrace.schema import FLIGHT_KEY, LINE_KEY

FIGURES = {"flights": "true", "known": "arr_del15 is not null", "late": "arr_del15 = 1"}


def monthly_revisions(lines: DataFrame) -> DataFrame:
    """Per flight month and month of files that report it (``month``, ``as_of``): the
    flights known by then, those with a known arrival, the late ones and their share.

    ``lines`` are the accepted lines, repeats included.
    """
    dated = lines.withColumns({"month": F.trunc("fl_date", "month"), "as_of": file_month("src_file")}).dropna(
        subset=["month", "as_of"])
    latest = dated.groupBy(*FLIGHT_KEY, "month", "as_of").agg(
        F.max_by("arr_del15", F.struct(*LINE_KEY)).alias("arr_del15"))
    history = Window.partitionBy(*FLIGHT_KEY).orderBy("as_of")
    number = {name: F.coalesce(F.expr(test), F.lit(False)).cast("bigint") for name, test in FIGURES.items()}
    changes = latest.select("month", "as_of", *(
        (value - F.coalesce(F.lag(value).over(history), F.lit(0))).alias(name) for name, value in number.items()))
    sums = changes.groupBy("month", "as_of").agg(*(F.sum(name).alias(name) for name in FIGURES))
    so_far = Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select("month", "as_of", *(F.sum(name).over(so_far).alias(name) for name in FIGURES)).withColumn(
        "late_share", ratio("late", "known"))
