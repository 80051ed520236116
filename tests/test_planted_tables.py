"""Jobs on small made-up tables: traffic drops that must be found, and a handful
of flights whose reports are worked out by hand."""

import datetime

import pytest

from aerotrace.plans import ingest, reports, series
from aerotrace.schema import ONTIME_RAW_SCHEMA, ONTIME_TEXT_FIELDS

START = datetime.date(2015, 1, 1)


def line(day, number, origin, dest, file="otp_2015_01_000.csv", line_no=None, **fields):
    own = dict.fromkeys(ONTIME_TEXT_FIELDS, "") | {
        "year": str(day.year), "month": str(day.month), "fl_date": day.isoformat(), "unique_carrier": "AA",
        "carrier": "AA", "fl_num": str(number), "origin": origin, "dest": dest, "origin_airport_id": f"1{ord(origin[0])}",
        "dest_airport_id": f"1{ord(dest[0])}", "origin_city_name": f"{origin} Town, XX",
        "dest_city_name": f"{dest} Town, XX", "dep_time_blk": "0800-0859", "arr_time_blk": "0900-0959",
        "dep_del15": "0.00", "arr_del15": "0.00"} | fields
    return (*(own[name] for name in ONTIME_TEXT_FIELDS), file, line_no or number + 2)


@pytest.fixture(scope="module")
def dropped(spark, tmp_path_factory):
    """150 days of steady traffic, with one day and one week of almost none."""
    folder = str(tmp_path_factory.mktemp("dropped"))
    lines, number = [], 0
    for day in range(150):
        flights = 1 if day == 30 or 90 <= day < 97 else 20
        for pair in [("AAA", "BBB"), ("BBB", "AAA")] * flights + [("AAA", "CCC"), ("CCC", "AAA")]:
            number += 1
            lines.append(line(START + datetime.timedelta(day), number, *pair))
    spark.createDataFrame(lines, ONTIME_RAW_SCHEMA).write.parquet(f"{folder}/ontime.parquet")
    return folder, spark


@pytest.mark.parametrize("job, keys", [
    (series.network_low_days, 8), (series.network_low_weeks, None), (series.airport_low_days, 16),
    (series.airport_low_weeks, None), (series.airport_below_network_threshold, None)])
def test_low_traffic_is_found(dropped, job, keys):
    folder, spark = dropped
    found = job(spark, folder).toPandas()
    lowest = {START + datetime.timedelta(day) for day in (30, *range(90, 97))}
    if keys:
        assert len(found) == keys and set(found.fl_date) == lowest
    assert len(found) and START + datetime.timedelta(96) in set(found.fl_date)


@pytest.fixture(scope="module")
def handful(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("handful"))
    january, february = datetime.date(2015, 1, 5), datetime.date(2015, 2, 5)
    later = "otp_2015_02_000.csv"
    lines = [
        line(january, 1, "AAA", "BBB", dep_del15="1.00", arr_delay="20.00"),
        line(january, 2, "BBB", "AAA"),
        line(january, 3, "AAA", "BBB", dep_time_blk="1000-1059"),
        line(january, 4, "AAA", "CCC", carrier="NULL"),
        line(february, 5, "CCC", "AAA", later, dep_del15=""),
        line(january, 1, "AAA", "BBB", later, 9, dep_del15="1.00", arr_delay="35.00"),  # a correction
        line(january, 6, "BBB", "AAA", later, 10),  # reported a month late
    ]
    lines.append(lines[1])  # loaded twice
    header = tuple(name.upper() for name in ONTIME_TEXT_FIELDS)
    lines += [(*header, "otp_2015_01_000.csv", 1), (*header, later, 1)]
    spark.createDataFrame(lines, ONTIME_RAW_SCHEMA).write.parquet(f"{folder}/ontime.parquet")
    return folder, spark


def test_reports_of_a_handful_of_flights(handful):
    folder, spark = handful
    rows = lambda job, *columns: sorted(tuple(row) for row in job(spark, folder).select(*columns).collect())
    january, february = datetime.date(2015, 1, 5), datetime.date(2015, 2, 5)
    assert rows(ingest.file_validation_report, "src_file", "lines", "header_lines", "repeated_lines", "late_lines",
                "missing_carrier_lines") == [
        ("otp_2015_01_000.csv", 6, 1, 1, 0, 1), ("otp_2015_02_000.csv", 4, 1, 0, 2, 0)]
    assert rows(ingest.late_reported_flights, "fl_num") == [(6,)]
    assert rows(ingest.flight_corrections, "fl_num") == [(1,)]
    assert rows(reports.busiest_airport_per_day, "fl_date", "airport", "movements") == [(january, "AAA", 5)]
    assert reports.flights_per_day(spark, folder).orderBy("fl_date").collect() == [(january, 5), (february, 1)]


@pytest.mark.parametrize("job, expected", [
    (reports.city_traffic_by_month_wide, [9, 0]), (reports.routes_by_month_wide, [5, 1]),
    (reports.departure_blocks_by_month_wide, [5, 1])])
def test_cross_tabs_hold_the_months_flown(handful, job, expected):
    folder, spark = handful
    flown = job(spark, folder).toPandas().iloc[:, -36:].sum()
    assert flown.iloc[12:14].astype(int).tolist() == expected and flown.sum() == sum(expected)
