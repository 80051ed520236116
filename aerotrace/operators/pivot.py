"""Cross-tabs between long and wide form.

Reports are computed long, ``(key, period, value)``, and pivoted as the last
step with an explicit list of column names, so the schema is fixed and
Spark does not run an extra job to discover the values.

Wide tables can have a thousand columns (one per day), so both directions
are built to keep query analysis cheap: the pivot runs on a column that
already holds the output column name (no renaming pass), and the unpivot is
one SQL expression instead of one API call per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = list(range(1, 37))


def month_columns(months: list[int] = MONTHS) -> list[str]:
    return [f"m{m}" for m in months]


def pivot_wide(
    long: DataFrame, key: list[str], name: Column, value_col: str, names: list[str]
) -> DataFrame:
    """One row per key, one column per entry of ``names``; missing cells are
    null.

    ``name`` gives each long row its output column name.  ``long`` has at
    most one row per (key, name), so each cell is that row's value.  The
    pivot aggregates per key after a shuffle on the key, with partial
    aggregation before it.
    """
    wide = (
        long.withColumn("_column", name)
        .groupBy(*key)
        .pivot("_column", names)
        .agg(F.sum(value_col).cast("bigint"))
    )
    return wide.select(*key, *names)


def pivot_months(long: DataFrame, key: list[str], value_col: str) -> DataFrame:
    """Cross-tab with the 36 columns m1..m36 of the study period."""
    name = F.concat(F.lit("m"), F.col("month_index").cast("string"))
    return pivot_wide(long, key, name, value_col, month_columns())


def date_column_name(d: dt.date) -> str:
    return "d" + d.strftime("%Y%m%d")


def pivot_dates(long: DataFrame, key: list[str], value_col: str, dates: list[dt.date]) -> DataFrame:
    """Cross-tab with one column ``dYYYYMMDD`` per date in ``dates``."""
    name = F.concat(F.lit("d"), F.date_format("fl_date", "yyyyMMdd"))
    return pivot_wide(long, key, name, value_col, [date_column_name(d) for d in dates])


def unpivot_dates(wide: DataFrame, key: list[str], value_name: str) -> DataFrame:
    """Back from ``dYYYYMMDD`` columns to (key, fl_date, value), nulls dropped.

    Each row's cells become an array of (column name, value) structs that is
    inlined: one generator pass, written as a single SQL expression.
    """
    date_cols = [c for c in wide.columns if c not in key]
    if not date_cols:
        empty = F.array().cast(f"array<struct<fl_date:date,{value_name}:bigint>>")
        return wide.select(*key, F.inline(empty))
    cells = ", ".join(f"named_struct('k', '{c}', 'v', `{c}`)" for c in date_cols)
    keys = ", ".join(f"`{k}`" for k in key)
    return (
        wide.selectExpr(keys, f"inline(array({cells}))")
        .filter(F.col("v").isNotNull())
        .select(
            *key,
            F.to_date(F.substring("k", 2, 8), "yyyyMMdd").alias("fl_date"),
            F.col("v").alias(value_name),
        )
    )
