"""The traffic study writes what the single jobs return."""

from aerotrace.plans import reports, series


def test_study_equals_the_single_jobs(spark, small_dir, scratch):
    for _ in range(2):  # a second run replaces the first
        rows = {row["output"]: row["rows"] for row in series.traffic_study_batch(spark, small_dir, scratch).collect()}
    assert len(rows) == 15
    for name, count in rows.items():
        job = getattr(series, name, None) or getattr(reports, name)
        expected = job(spark, small_dir)
        written = spark.read.option("header", True).csv(f"{scratch}/{name}", schema=expected.schema)
        assert written.count() == expected.count() == count, name
        if count:
            assert spark.read.option("header", True).csv(f"{scratch}/{name}").columns == expected.columns, name
