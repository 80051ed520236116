"""Laws the reports obey on generated flights (made-up lines for the test:
random airports, carriers, flags, repeats and corrections)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerotrace.operators import delays, flights as fl, timeseries as ts, traffic
from aerotrace.schema import ONTIME_RAW_SCHEMA, ONTIME_TEXT_FIELDS

CODES = ["AAA", "BBB", "CCC", "DDD", "aaa"]
FLAG = st.sampled_from(["0.00", "1.00", ""])

line = st.fixed_dictionaries({
    "day": st.integers(0, 40),
    "carrier": st.sampled_from(["K1", "K2", "NULL", ""]),
    "fl_num": st.integers(1, 6),
    "origin": st.sampled_from(CODES),
    "dest": st.sampled_from(CODES),
    "dep15": FLAG,
    "arr15": FLAG,
    "file": st.integers(0, 2),
    "copies": st.integers(1, 2),
})


def _raw(spark, lines):
    rows = []
    for n, ln in enumerate(lines):
        d = dt.date(2015, 12, 1) + dt.timedelta(days=ln["day"])
        row = {f: "" for f in ONTIME_TEXT_FIELDS}
        row.update({
            "year": str(d.year), "month": str(d.month), "fl_date": d.isoformat(),
            "unique_carrier": "U1", "carrier": ln["carrier"], "fl_num": str(ln["fl_num"]),
            "airline_id": "1", "origin": ln["origin"], "dest": ln["dest"],
            "origin_airport_id": str(CODES.index(ln["origin"])),
            "dest_airport_id": str(CODES.index(ln["dest"])),
            "origin_city_name": ln["origin"] + " city, ST", "dest_city_name": ln["dest"] + " city, ST",
            "dep_time_blk": "0600-0659", "arr_time_blk": "0800-0859",
            "dep_del15": ln["dep15"], "arr_del15": ln["arr15"],
        })
        values = [row[f] for f in ONTIME_TEXT_FIELDS] + [f"otp_2016_0{ln['file'] + 1}_000.csv", n + 2]
        rows += [tuple(values)] * ln["copies"]
    return spark.createDataFrame(rows, ONTIME_RAW_SCHEMA)


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_counting_laws(spark, lines):
    flights = fl.with_month_index(fl.current_flights(_raw(spark, lines))).persist()
    n = flights.count()
    keys = {(ln["day"], ln["fl_num"], ln["origin"]) for ln in lines}
    assert n == len(keys)
    assert traffic.flights_per_day(flights).agg(F.sum("flights")).first()[0] == n
    per_carrier = dict(delays.flights_per_carrier(flights).collect())
    late = dict(delays.delayed_per_carrier(flights).collect())
    on_time = dict(delays.on_time_per_carrier(flights).collect())
    unknown = dict(
        fl.known_carrier(flights).filter(F.col("dep_del15").isNull())
        .groupBy("carrier").count().collect()
    )
    for carrier, total in per_carrier.items():
        assert late.get(carrier, 0) + on_time.get(carrier, 0) + unknown.get(carrier, 0) == total
    edges_total = traffic.busiest_routes(flights).select(
        "origin_airport_id", "dest_airport_id", "flights").distinct().agg(F.sum("flights")).first()[0]
    assert edges_total == n
    totals = traffic.airport_totals(flights).agg(F.sum("total_flights")).first()[0]
    assert totals == 2 * n
    flights.unpersist()


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_undirected_routes_ignore_direction(spark, lines):
    flipped = [dict(ln, origin=ln["dest"], dest=ln["origin"]) for ln in lines]
    # flipping both ends changes the flight key, so compare on flights whose
    # key stays unique either way
    def monthly(ls):
        flights = fl.with_month_index(fl.current_flights(_raw(spark, ls)))
        return sorted(tuple(r) for r in traffic.routes_by_month(flights).collect())
    if len({(ln["day"], ln["fl_num"], ln["origin"]) for ln in lines}) == len(lines) == len(
        {(ln["day"], ln["fl_num"], ln["dest"]) for ln in lines}
    ):
        assert monthly(lines) == monthly(flipped)


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=8, max_size=40), st.sampled_from([3, 4, 5]))
def test_decomposition_adds_up(spark, values, period):
    rows = [("X", dt.date(2015, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "airport string, fl_date date, movements bigint")
    grid = ts.fill_gaps(ts.airport_grid(series, ts.spine_bounds(series)))
    for r in ts.decompose(grid, ["airport"], period=period).collect():
        if r.trend is not None:
            assert abs(r.trend + r.seasonal + r.residual - r.observed) < 1e-9


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25), st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    raw = _raw(spark, lines)
    a = sorted(tuple(r) for r in traffic.airport_traffic_by_day(fl.current_flights(raw)).collect())
    b = sorted(tuple(r) for r in traffic.airport_traffic_by_day(
        fl.current_flights(raw.repartition(parts))).collect())
    assert a == b
