"""Every job with reference SQL returns the same rows as that SQL."""

import importlib

import pytest

from aerotrace.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_result

JOB_MODULES = [
    "aerotrace.plans.reports",
    "aerotrace.plans.series",
    "aerotrace.plans.network",
    "aerotrace.plans.ingest",
    "aerotrace.plans.operations",
    "aerotrace.plans.sketches",
]

ORDERED = {"busiest_routes", "route_delay_rate", "airport_delay_rate"}


def job(name):
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(mod_name)
        if hasattr(mod, name):
            return getattr(mod, name)
    pytest.skip(f"{name} is run by the streaming checks, not as a batch job")


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    tables_dir = request.getfixturevalue(f"{which}_dir")
    expected = duckdb_result(tables_dir, reference_sql(name))
    result = job(name)(spark, tables_dir)
    assert_same_rows(result, expected, ordered=name in ORDERED)
