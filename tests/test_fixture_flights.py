"""Eight hand-made flights read from two CSV files, with answers worked out
by hand for every report."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerotrace.operators import delays, flights as fl, journeys, traffic
from aerotrace.plans import operations
from aerotrace.schema import ONTIME_TEXT_FIELDS
from aerotrace.sources.tables import read_ontime_csv

CITY = {"AAA": "Aton, North Ridge", "BBB": "Bexley, Vale", "CCC": "Corra, Hill", "DDD": "Dunmore, Flat"}
AIRPORT_ID = {"AAA": "10001", "BBB": "10002", "CCC": "10003", "DDD": "10004"}

# (date, carrier, origin, dest, dep15, arr15, carrier, weather, nas, security, late)
EIGHT_FLIGHTS = [
    ("2014-01-01", "K1", "AAA", "BBB", "0", "0", None, None, None, None, None),
    ("2014-01-01", "K1", "BBB", "AAA", "1", "1", 20, 0, 10, 0, 0),
    ("2014-01-01", "K2", "AAA", "CCC", "1", "1", 40, 0, 0, 0, 0),
    ("2014-01-02", "K3", "CCC", "AAA", "1", "1", 15, 25, 0, 0, 0),
    ("2015-01-01", "K1", "AAA", "BBB", None, None, None, None, None, None, None),
    ("2015-01-01", "K2", "BBB", "AAA", "0", "0", None, None, None, None, None),
    ("2016-12-31", "K1", "AAA", "BBB", "1", "1", 0, 0, 5, 3, 12),
    ("2017-01-01", "NULL", "DDD", "AAA", "0", "0", None, None, None, None, None),
]


def _text(v):
    return "" if v is None else f"{float(v):.2f}"


def _line(i, flight):
    date, carrier, origin, dest, dep15, arr15, *causes = flight
    d = dt.date.fromisoformat(date)
    row = {name: "" for name in ONTIME_TEXT_FIELDS}
    row.update({
        "year": str(d.year), "quarter": str((d.month - 1) // 3 + 1), "month": str(d.month),
        "day_of_month": str(d.day), "day_of_week": str(d.isoweekday()),
        "fl_date": date if d.year != 2016 else f"{d.month}/{d.day}/{d.year} 12:00:00 AM",
        "unique_carrier": carrier if carrier != "NULL" else "K9",
        "airline_id": "19001", "carrier": carrier, "fl_num": str(100 + i),
        "origin_airport_id": AIRPORT_ID[origin], "origin": origin, "origin_city_name": CITY[origin],
        "dest_airport_id": AIRPORT_ID[dest], "dest": dest, "dest_city_name": CITY[dest],
        "dep_del15": _text(dep15), "arr_del15": _text(arr15),
        "dep_delay_new": "20.00" if dep15 == "1" else ("0.00" if dep15 == "0" else ""),
        "dep_time_blk": "0900-0959", "arr_time_blk": "1100-1159",
    })
    for name, v in zip(["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                        "late_aircraft_delay"], causes):
        row[name] = _text(v)
    return [row[name] for name in ONTIME_TEXT_FIELDS]


@pytest.fixture(scope="module")
def flights(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for part, chunk in enumerate([EIGHT_FLIGHTS[:4], EIGHT_FLIGHTS[4:]]):
        with open(os.path.join(folder, f"otp_2014_0{part + 1}_000.csv"), "w", newline="") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_NONNUMERIC)
            w.writerow([n.upper() for n in ONTIME_TEXT_FIELDS])
            for i, f in enumerate(chunk):
                w.writerow(_line(part * 10 + i, f))
    raw = read_ontime_csv(spark, str(folder))
    return fl.with_month_index(fl.current_flights(raw)).persist()


def _dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) if len(vals) > 1 else r[vals[0]] for r in df.collect()}


def test_csv_read_keeps_quoted_commas(flights):
    assert flights.count() == 8
    assert {r.origin_city_name for r in flights.collect()} <= set(CITY.values())


def test_flights_per_day(flights):
    got = [r.flights for r in traffic.flights_per_day(flights).orderBy("fl_date").collect()]
    assert got == [3, 1, 2, 1, 1]


def test_carrier_reports(flights):
    assert _dict(delays.flights_per_carrier(flights), "carrier", "flights") == {"K1": 4, "K2": 2, "K3": 1}
    assert _dict(delays.delayed_per_carrier(flights), "carrier", "delay_count") == {"K1": 2, "K2": 1, "K3": 1}
    assert _dict(delays.on_time_per_carrier(flights), "carrier", "not_delay_count") == {"K1": 1, "K2": 1}


def test_delay_causes(flights):
    counts = delays.delay_cause_counts(flights)
    cols = counts.columns[1:]
    assert _dict(counts, "carrier", *cols) == {
        "K1": (2, 1, 1, None, 1),
        "K3": (None, None, None, 1, None),
    }
    minutes = delays.delay_cause_minutes(flights)
    assert _dict(minutes, "carrier", *minutes.columns[1:]) == {
        "K1": (15, 20, 3, None, 12),
        "K2": (None, 40, None, None, None),
        "K3": (None, 15, None, 25, None),
    }


def test_airport_days_need_both_directions(flights):
    got = {(str(r.fl_date), r.airport): r.movements
           for r in traffic.airport_traffic_by_day(flights).collect()}
    assert got == {("2014-01-01", "AAA"): 3, ("2014-01-01", "BBB"): 2,
                   ("2015-01-01", "AAA"): 2, ("2015-01-01", "BBB"): 2}


def test_routes(flights):
    got = [(r.origin, r.dest, r.flights) for r in traffic.busiest_routes(flights).collect()]
    assert got == [("AAA", "BBB", 3), ("BBB", "AAA", 2), ("AAA", "CCC", 1),
                   ("CCC", "AAA", 1), ("DDD", "AAA", 1)]
    monthly = traffic.routes_by_month(fl.in_study_years(flights))
    got = {(r.airport_a, r.airport_b, r.month_index): r.flights for r in monthly.collect()}
    assert got == {("AAA", "BBB", 1): 2, ("AAA", "BBB", 13): 2, ("AAA", "BBB", 36): 1,
                   ("AAA", "CCC", 1): 2}


def test_delay_rates(flights):
    routes = {(r.origin, r.dest): (r.delay_count, r.flights)
              for r in delays.route_delay_rate(flights).collect()}
    assert routes == {("AAA", "CCC"): (1, 1), ("CCC", "AAA"): (1, 1),
                      ("AAA", "BBB"): (1, 2), ("BBB", "AAA"): (1, 2)}
    rates = _dict(delays.airport_delay_rate(flights), "airport", "delay_rate")
    assert rates == {"CCC": 1.0, "AAA": 0.5, "BBB": 0.5, "DDD": 0.0}
    known = _dict(delays.airport_delay_rate(flights, denominator="known"), "airport", "delay_rate")
    assert abs(known["AAA"] - 2 / 3) < 1e-12


def test_airport_totals(flights):
    got = _dict(traffic.airport_totals(flights), "airport", "origin_count", "dest_count")
    assert got == {"AAA": (4, 4), "BBB": (2, 3), "CCC": (1, 1), "DDD": (1, 0)}
    one_way = {r.airport for r in traffic.origin_only_airports(flights).collect()}
    assert one_way == {"DDD"}
    assert traffic.dest_only_airports(flights).count() == 0


def test_summary_adds_up(flights):
    row = delays.carrier_delay_summary(flights).filter(F.col("carrier") == "K1").first()
    assert row.delayed + row.on_time + row.unknown == row.flights == 4
    assert row.delay_rate == 2 / 3
    assert (row.nas_minutes, row.weather_minutes) == (15, 0)


def _write_csv(folder, name, rows):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_NONNUMERIC)
        w.writerow([n.upper() for n in ONTIME_TEXT_FIELDS])
        for r in rows:
            w.writerow(r)


def test_short_csv_line_is_quarantined(spark, tmp_path):
    full = _line(0, EIGHT_FLIGHTS[0])
    short = _line(1, EIGHT_FLIGHTS[1])[: ONTIME_TEXT_FIELDS.index("wheels_on")]
    _write_csv(tmp_path, "otp_2014_01_000.csv", [full, short])
    raw = read_ontime_csv(spark, str(tmp_path))
    rejected = fl.rejected_lines(raw).collect()
    assert [(r.src_file, r.reason) for r in rejected] == [("otp_2014_01_000.csv", "short_line")]
    assert fl.current_flights(raw).count() == 1


def test_unreadable_dates_are_quarantined_not_flights(spark):
    from aerotrace.schema import ONTIME_RAW_SCHEMA

    good = _line(0, EIGHT_FLIGHTS[0])
    # made-up broken copies of the same flight in a later file: a day that
    # does not exist and a third date layout
    broken = []
    for text in ["2014-02-30", "01.01.2014"]:
        row = list(good)
        row[ONTIME_TEXT_FIELDS.index("fl_date")] = text
        broken.append(row)
    rows = [tuple(good) + ("otp_2014_01_000.csv", 2)] + [
        tuple(b) + ("otp_2014_02_000.csv", 2 + i) for i, b in enumerate(broken)
    ]
    raw = spark.createDataFrame(rows, ONTIME_RAW_SCHEMA)
    current = fl.current_flights(raw).collect()
    assert [(str(r.fl_date), r.src_file) for r in current] == [("2014-01-01", "otp_2014_01_000.csv")]
    reasons = sorted(r.reason for r in fl.rejected_lines(raw).collect())
    assert reasons == ["bad_date", "bad_date"]


def _odd_lines(spark):
    """Three days of two services, in versions, repeated and with missing keys."""
    from aerotrace.schema import ONTIME_RAW_SCHEMA

    place = ONTIME_TEXT_FIELDS.index
    rows = []
    for day in ("2014-01-01", "2014-01-02", "2014-01-03"):
        for number in ("7", "8", "", None):
            row = _line(0, (day, *EIGHT_FLIGHTS[0][1:]))
            row[place("fl_num")] = number
            row[place("crs_dep_time")], row[place("crs_arr_time")] = "0900", "1100"
            rows.append(tuple(row) + ("otp_2014_01_000.csv", len(rows) + 2))
            row[place("origin")] = None
            rows.append(tuple(row) + ("otp_2014_01_000.csv", len(rows) + 2))
    later = [row[:-2] + ("otp_2014_02_000.csv", row[-1]) for row in rows[:5]]
    return spark.createDataFrame([*rows, *later, *later[:2], *rows[-2:]], ONTIME_RAW_SCHEMA)


def _shuffle_sort(frame):
    """The sort that comes before the first shuffle of the plan."""
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if " Sort [" in line][-1].split("Sort [")[1]


def test_current_flight_table_is_shuffled_by_service(spark):
    raw = _odd_lines(spark)
    table = fl.current_flight_table(raw)
    assert _shuffle_sort(table).startswith("fl_num")
    rows = table.select("fl_date", "fl_num", "origin", "src_file", "src_line").collect()
    # '' and null are one missing flight number, so a day has 3 flights for each origin.
    assert len(rows) == 18 and sum(row.src_file == "otp_2014_02_000.csv" for row in rows) == 5
    assert sorted(map(str, rows)) == sorted(map(str, fl.current_flights(raw).select(*rows[0].__fields__).collect()))


def test_earliest_arrivals_are_shuffled_by_service(spark, tmp_path):
    raw = _odd_lines(spark)
    raw.write.parquet(str(tmp_path / "ontime.parquet"))
    found = operations.earliest_arrivals(spark, str(tmp_path))
    assert _shuffle_sort(found).startswith("fl_num")
    times = {name: F.col(name) for name in ("crs_dep_time", "crs_arr_time")}
    expected = journeys.earliest_arrivals(fl.current_flights(raw, times)).collect()
    # Flights without an airport of departure are left out.
    assert sorted(map(str, found.collect())) == sorted(map(str, expected)) and len(expected) == 3
