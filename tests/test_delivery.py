"""Delivered text files: CSV lines, GeoJSON points, and what is made of flights."""

import datetime
import os

from pyspark.sql import types as T

from aerotrace.operators import connections, history
from aerotrace.plans import ingest, operations
from aerotrace.schema import ONTIME_TEXT_FIELDS
from aerotrace.sources.tables import geojson_points, load_ontime, read_ontime_csv
from tests.compare import assert_same_rows, rows


def test_csv_files_read_in_splits_equal_the_stored_table(spark, small_dir, scratch):
    """The table's lines as CSV files, with blank lines and plain blanks."""
    stored = load_ontime(spark, small_dir).dropDuplicates(["src_file", "src_line"])
    table = stored.toPandas().sort_values(["src_file", "src_line"])
    files = sorted(table.src_file.unique())[10:16]
    table = table[table.src_file.isin(files)]
    os.makedirs(f"{scratch}/csv")
    for name, lines in table.groupby("src_file"):
        at = {line.src_line: line for line in lines.itertuples()}
        with open(f"{scratch}/csv/{name}", "w", encoding="utf-8") as out:
            for number in range(1, max(at) + 1):
                fields = [getattr(at[number], field) for field in ONTIME_TEXT_FIELDS] if number in at else []
                given = [field for field in fields if field is not None]
                out.write(",".join(f'"{field}"' if "," in field else field for field in given) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        raw = read_ontime_csv(spark, f"{scratch}/csv").cache()
        assert raw.rdd.getNumPartitions() > 6
        same = stored.where(stored.src_file.isin(files))
        for report in (ingest.fl.current_flight_table, ingest.fl.rejected_lines, ingest.lines.file_validation_report,
                       ingest.lines.flight_corrections):
            assert_same_rows(report(read_ontime_csv(spark, f"{scratch}/csv")), report(same).toPandas())
    finally:
        raw.unpersist()
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_delivered_files_are_written_apart(spark, scratch):
    good = dict.fromkeys(ONTIME_TEXT_FIELDS, "") | {
        "year": "2015", "fl_date": "2015-01-05", "unique_carrier": "AA", "fl_num": "7", "origin": "AAA"}
    line = lambda **changes: ",".join((good | changes).values())
    first = [",".join(name.upper() for name in ONTIME_TEXT_FIELDS), line(), line(fl_date="2015-02-30"), "2015,1", ""]
    second = [*first[:1], line(dest="BBB")]
    lines = [(name, number, text) for name, file in (("a.csv", first), ("a_again.csv", first), ("b.csv", second))
             for number, text in enumerate(file, 1)]
    delivered = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    flights = ingest.deliver_files(delivered, scratch).collect()
    assert [(f.fl_num, f.dest, f.src_file, f.reports) for f in flights] == [(7, "BBB", "b.csv", 2)]
    assert sorted(spark.read.parquet(f"{scratch}/quarantine").collect()) == [
        ("a.csv", 3, "bad_date"), ("a.csv", 4, "field_count")]
    assert spark.read.parquet(f"{scratch}/skipped_files").collect() == [("a_again.csv", "a.csv")]


def test_geojson_documents(spark):
    point = '{"type":"Feature","properties":{"City":"\\u00c5by"},"geometry":{"type":"Point","coordinates":[1.5,2,9]}}'
    documents = spark.createDataFrame([
        ("many", '{"features": [%s, {"geometry": null, "properties": {}}], "type": "FeatureCollection"}' % point),
        ("one", point)], "name string, document string")
    properties = T.StructType([T.StructField("City", T.StringType())])
    found = geojson_points(documents, "document", properties).select(
        "name", "position", "longitude", "latitude", "properties.City").collect()
    assert sorted(found) == [("many", 1, 1.5, 2.0, "Åby"), ("many", 2, None, None, None), ("one", 1, 1.5, 2.0, "Åby")]


def test_airport_points_of_the_given_files(spark, small_dir):
    points = ingest.load_airport_points(spark, small_dir)
    assert points.count() > 100
    assert points.where("longitude is null").count() == 1


def test_broken_connections(spark):
    day = datetime.date(2015, 1, 31)
    flights = spark.createDataFrame([
        (day, "AAA", "HUB", "2200", "2330", 0.0, 50.0),      # arrives 50 minutes late
        (day + datetime.timedelta(1), "HUB", "BBB", "0015", "0100", 0.0, 0.0),   # 45 minutes later: missed
        (day + datetime.timedelta(1), "HUB", "CCC", "0230", "0300", None, None),  # cancelled
        (day + datetime.timedelta(1), "HUB", "DDD", "0229", "0300", 0.0, None),   # reached
        (day + datetime.timedelta(1), "HUB", "EEE", "0231", "0300", 0.0, 0.0),    # too late to offer
        (day + datetime.timedelta(1), "HUB", "AAA", "0100", "0300", 0.0, 0.0),    # back again
    ], "fl_date date, origin string, dest string, crs_dep_time string, crs_arr_time string, "
       "dep_delay double, arr_delay double")
    found = connections.broken_connections(flights).collect()
    assert found == [("HUB", datetime.date(2015, 2, 1), 3, 2, 2 / 3)]


def test_airport_history_starts_a_version_when_details_return(spark):
    day = lambda number: datetime.date(2015, 1, number)
    flights = spark.createDataFrame(
        [(day(n), "f", n, 1, code, "Town", "TT", 2, "ZZZ", "Zed", "ZZ")
         for n, code in ((1, "AAA"), (3, "AAA"), (7, "BBB"), (9, "AAA"))],
        "fl_date date, src_file string, src_line bigint, origin_airport_id int, origin string, "
        "origin_city_name string, origin_state_abr string, dest_airport_id int, dest string, "
        "dest_city_name string, dest_state_abr string")
    found = history.airport_history(flights).where("airport_id = 1").orderBy("version").collect()
    assert [(r.version, r.code, r.valid_from, r.valid_to) for r in found] == [
        (1, "AAA", day(1), day(6)), (2, "BBB", day(7), day(8)), (3, "AAA", day(9), None)]


def test_late_arrival_risk_halves_the_log_loss(spark, small_dir, scratch):
    import numpy as np

    scored = operations.late_arrival_risk(spark, small_dir, f"{scratch}/model").toPandas()
    assert os.path.isdir(f"{scratch}/model/metadata")
    known = scored[scored.late.notna()]
    chance = known.probability.clip(1e-9, 1 - 1e-9)
    loss = -np.where(known.late == 1, np.log(chance), np.log(1 - chance)).mean()
    share = known.late.mean()
    assert loss < 0.5 * -(share * np.log(share) + (1 - share) * np.log(1 - share))
    again = operations.late_arrival_risk(spark, small_dir, f"{scratch}/model")
    assert rows(again.toPandas()) == rows(scored)
