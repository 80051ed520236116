"""Command line for the scheduled jobs (run with ``spark-submit`` or python).

    python -m aerotrace.cli reports --tables DIR --out DIR
    python -m aerotrace.cli ingest  --tables DIR --table DIR --quarantine DIR
    python -m aerotrace.cli upsert  --lines PATH --root DIR [--csv]
    python -m aerotrace.cli stream  --landing DIR --root DIR [--available-now]
    python -m aerotrace.cli query   NAME --tables DIR --out DIR

``--tables`` is a folder with the Parquet tables ``ontime``, ``airports``,
``state_shapes`` and ``airport_merges``.  Iterative jobs need
``spark.checkpoint.dir`` set to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from aerotrace.plans import ingest, network, operations, reports, series, sketches
from aerotrace.session import build_session
from aerotrace.sources import sinks
from aerotrace.sources.tables import load_airports, load_ontime, read_ontime, read_ontime_csv
from aerotrace.streaming.ontime_stream import StreamFolders, start_ontime_stream

JOB_MODULES = [reports, series, network, ingest, operations, sketches]


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerotrace")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("reports", help="every batch report as CSV folders")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("ingest", help="typed table by year/month plus quarantine")
    p.add_argument("--tables", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("upsert", help="merge new on-time files into the current flights table")
    p.add_argument("--lines", required=True, help="Parquet lines, or CSV files with --csv")
    p.add_argument("--root", required=True)
    p.add_argument("--csv", action="store_true")

    p = sub.add_parser("stream", help="ingest files as they land in a folder")
    p.add_argument("--landing", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--csv", action="store_true", help="landing files are monthly CSV files")

    p = sub.add_parser("query", help="run one named job and write it as CSV")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "reports":
        raw, airports = load_ontime(spark, args.tables), load_airports(spark, args.tables)
        ingest.run_flight_reports(raw, airports, args.out).show(truncate=False)
    elif args.command == "ingest":
        ingest.write_flights_table(load_ontime(spark, args.tables), args.table, args.quarantine)
    elif args.command == "upsert":
        lines = read_ontime_csv(spark, args.lines) if args.csv else read_ontime(spark, args.lines)
        ingest.upsert_current_flights(lines, args.root)
    elif args.command == "stream":
        query = start_ontime_stream(
            spark, args.landing, StreamFolders(args.root),
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=args.available_now,
            file_format="csv" if args.csv else "parquet",
        )
        query.awaitTermination()
    elif args.command == "query":
        sinks.sink_csv(_job(args.name)(spark, args.tables), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
