"""The command line runs jobs end to end."""

import os

from aerotrace import cli


def test_query_and_upsert_commands(spark, small_dir, scratch):
    out = os.path.join(scratch, "routes")
    assert cli.main(["--master", "local[2]", "query", "busiest_routes",
                     "--tables", small_dir, "--out", out]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.count() > 0 and "flights" in back.columns
    root = os.path.join(scratch, "current")
    assert cli.main(["--master", "local[2]", "upsert", "--lines",
                     os.path.join(small_dir, "ontime.parquet"), "--root", root]) == 0
    assert os.path.isdir(os.path.join(root, "current_flights"))
