"""Command-line entry for the batch jobs.

    python -m tarmac transform --input <landing folder> --staging <staging folder>
    python -m tarmac load --staging <staging folder> --table db.airport_daily_stats \\
        --root <table folder> --mode append
    python -m tarmac load --staging <staging folder> --format jdbc --option url=jdbc:... \\
        --table airport_daily_stats --mode append
    python -m tarmac repair --table db.airport_daily_stats --root <table folder>
    python -m tarmac refresh --input ... --staging ... --table ... --root ... --mode overwrite
    python -m tarmac archive --input ... --archive <archive folder>
    python -m tarmac incremental --input ... --state ...
    python -m tarmac topic --servers <host:port,...> --topic <name> --landing <landing folder> --state ...
    python -m tarmac stream --input <landing folder> --table db.airport_daily_stats_live \\
        --root <table folder> --checkpoint <checkpoint folder>

On a cluster, ship the package (``zip -r tarmac.zip tarmac``) and run
``spark-submit --py-files tarmac.zip tarmac/__main__.py <job> ...``.

Each job prints a JSON report and exits with a non-zero status on failure;
a failed transform leaves the previous staged output in place and a failed
load leaves the table unchanged.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict, is_dataclass

from tarmac.session import build_session


def _report(obj) -> str:
    if is_dataclass(obj):
        obj = asdict(obj)
    return json.dumps(obj, default=str)


def _file_arguments(job: argparse.ArgumentParser) -> None:
    job.add_argument("--date-format", action="append", help="format of flight dates, e.g. M/d/yyyy; may be repeated (default yyyy-MM-dd)")
    job.add_argument("--files", default="*.csv{,.gz}", help="pattern of the file names")


def _target_arguments(job: argparse.ArgumentParser) -> None:
    where = job.add_mutually_exclusive_group(required=True)
    where.add_argument("--root", help="folder holding the batches of a catalog table")
    where.add_argument("--format", help="connector of a table outside the catalog")
    job.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="connector option; may be repeated")
    job.add_argument("--quarantine", default=None, help="folder for rows that break the table's keys (default: below --root)")


def _target(args: argparse.Namespace):
    """The table that the arguments name, and the folder for rows it can't take."""
    from tarmac.plans.warehouse import WarehouseTarget, connector_target

    if args.format:
        return connector_target(args.format, dict(option.split("=", 1) for option in args.option), args.table), args.quarantine
    return WarehouseTarget(args.table, args.root), args.quarantine or f"{args.root.rstrip('/')}/_quarantine"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    jobs = parser.add_subparsers(dest="job", required=True)
    t = jobs.add_parser("transform", help="flight files -> staged airport-day statistics")
    t.add_argument("--input", required=True)
    t.add_argument("--staging", required=True)
    _file_arguments(t)
    ld = jobs.add_parser("load", help="staged statistics -> warehouse table")
    ld.add_argument("--staging", required=True)
    ld.add_argument("--table", required=True)
    _target_arguments(ld)
    ld.add_argument("--mode", default="append", choices=["append", "overwrite", "error", "ignore", "replace_dates", "upsert"])
    ld.add_argument("--load-id", default=None)
    rp = jobs.add_parser("repair", help="keep one row per key of the warehouse table")
    rp.add_argument("--table", required=True)
    rp.add_argument("--root", required=True)
    r = jobs.add_parser("refresh", help="transform, then load the warehouse table")
    r.add_argument("--input", required=True)
    r.add_argument("--staging", required=True)
    r.add_argument("--table", required=True)
    r.add_argument("--mode", default="append", choices=["append", "overwrite", "error", "ignore"])
    _file_arguments(r)
    _target_arguments(r)
    ar = jobs.add_parser("archive", help="flight files -> typed table by flight month")
    ar.add_argument("--input", required=True)
    ar.add_argument("--archive", required=True)
    _file_arguments(ar)
    inc = jobs.add_parser("incremental", help="process only newly delivered flight files")
    inc.add_argument("--input", required=True)
    inc.add_argument("--state", required=True)
    tp = jobs.add_parser("topic", help="land new messages of the flight record topic and count them")
    tp.add_argument("--servers", required=True, help="Kafka brokers; needs Spark's Kafka connector")
    tp.add_argument("--topic", required=True)
    tp.add_argument("--landing", required=True)
    tp.add_argument("--state", required=True)
    st = jobs.add_parser("stream", help="keep airport-day statistics current as files land")
    st.add_argument("--input", required=True)
    st.add_argument("--table", required=True)
    st.add_argument("--root", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--files-per-batch", type=int, default=None)
    st.add_argument("--until-caught-up", action="store_true", help="stop once every landed file is processed")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(f"tarmac-{args.job}")
    try:
        if args.job == "transform":
            from tarmac.plans.transform import run_transform
            from tarmac.sources.flight_files import DATE_FORMATS

            print(_report(run_transform(spark, args.input, args.staging, args.date_format or DATE_FORMATS, args.files)))
        elif args.job == "load":
            from tarmac.plans import warehouse
            from tarmac.plans.transform import read_staged_output

            target, quarantine = _target(args)
            staged = read_staged_output(spark, args.staging)
            if args.mode == "replace_dates":
                report = warehouse.replace_batch_dates(spark, staged, target, args.load_id, quarantine)
            elif args.mode == "upsert":
                report = warehouse.upsert_by_key(spark, staged, target, args.load_id, quarantine)
            else:
                report = warehouse.load_batch(spark, staged, target, args.mode, args.load_id, quarantine)
            print(_report(report))
            if report.status != "match":
                return 2
        elif args.job == "repair":
            from tarmac.plans.warehouse import WarehouseTarget, repair_duplicate_keys

            report = repair_duplicate_keys(spark, WarehouseTarget(args.table, args.root))
            print(_report(report))
            if report.status != "match":
                return 2
        elif args.job == "refresh":
            from tarmac.plans.refresh import refresh_warehouse
            from tarmac.sources.flight_files import DATE_FORMATS

            target, quarantine = _target(args)
            report = refresh_warehouse(spark, args.input, args.staging, target, args.mode, quarantine, args.date_format or DATE_FORMATS, args.files)
            print(_report({"transform": asdict(report.transform), "load": asdict(report.load)}))
            if report.load.status != "match":
                return 2
        elif args.job == "archive":
            from tarmac.plans.archive import build_archive
            from tarmac.sources.flight_files import DATE_FORMATS

            print(_report({"folder": build_archive(spark, args.input, args.archive, args.date_format or DATE_FORMATS, args.files)}))
        elif args.job == "incremental":
            from tarmac.plans.incremental import run_incremental

            print(_report(run_incremental(spark, args.input, args.state)))
        elif args.job == "topic":
            from tarmac.plans.topic_refresh import refresh_from_topic
            from tarmac.streaming.topic_ingest import kafka_messages

            print(_report(refresh_from_topic(kafka_messages(spark, args.servers, args.topic), args.landing, args.state)))
        else:
            from tarmac.streaming.flight_stream import read_flight_stream, start_airport_daily_stats
            from tarmac.streaming.sinks import KeyedTable

            sink = KeyedTable(args.table, args.root, ("airport", "date"))
            flights = read_flight_stream(spark, args.input, args.files_per_batch)
            query = start_airport_daily_stats(flights, sink, args.checkpoint, available_now=args.until_caught_up)
            query.awaitTermination()
        return 0
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if owns_session:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
