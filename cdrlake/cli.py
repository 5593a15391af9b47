"""Command-line entry for the batch jobs.

    python -m cdrlake extract --tables s3a://lake/source --root s3a://lake --hours 1
    python -m cdrlake report --root s3a://lake
    python -m cdrlake pipeline --jdbc-url jdbc:mysql://db/cdr --root s3a://lake
    python -m cdrlake backfill --tables ... --root ... --start 2025-03-01 --end 2025-04-01

On a cluster, ship the package with ``--py-files`` and submit
``cdrlake/__main__.py`` with the same arguments.
Sources are either a folder of Parquet tables (``--tables``) or a database
(``--jdbc-url``; credentials from ``--jdbc-user`` and ``--jdbc-password-file``).
Each command prints its result as one JSON line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession


def _timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _sources(spark: SparkSession, args) -> tuple[DataFrame, DataFrame]:
    if args.tables:
        from cdrlake.sources.tables import read_calls, read_customers
        return read_calls(spark, args.tables), read_customers(spark, args.tables)
    if not args.jdbc_url:
        raise SystemExit("give --tables or --jdbc-url")
    from cdrlake.sources.jdbc import JdbcSource, bucket_predicates, jdbc_table_scan
    password = None
    if args.jdbc_password_file:
        with open(args.jdbc_password_file, encoding="utf-8") as fh:
            password = fh.read().strip()
    source = JdbcSource(args.jdbc_url, args.jdbc_user, password, args.jdbc_driver)
    part = {}
    if args.partition_column:
        part = dict(partition_column=args.partition_column, lower=args.lower_bound,
                    upper=args.upper_bound, num_partitions=args.partitions)
    calls = jdbc_table_scan(spark, source, args.calls_table, **part)
    preds = (bucket_predicates("customer_id", args.customer_buckets)
             if args.customer_buckets else None)
    customers = jdbc_table_scan(spark, source, args.customers_table, predicates=preds)
    return calls, customers


def _jsonable(row: dict) -> dict:
    return {k: (v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v) for k, v in row.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cdrlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "pipeline", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--tables")
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-user")
        p.add_argument("--jdbc-password-file")
        p.add_argument("--jdbc-driver")
        p.add_argument("--calls-table", default="cdr_records")
        p.add_argument("--customers-table", default="customers")
        p.add_argument("--partition-column")
        p.add_argument("--lower-bound")
        p.add_argument("--upper-bound")
        p.add_argument("--partitions", type=int)
        p.add_argument("--customer-buckets", type=int,
                       help="read the roster as this many hash buckets of customer_id")
        p.add_argument("--root", required=True)
        p.add_argument("--hours", type=int, default=1)
        p.add_argument("--run-id")
        p.add_argument("--multi-file", action="store_true",
                       help="write parallel part files instead of one per output")
    sub.choices["extract"].add_argument("--mode", default="incremental")
    sub.choices["extract"].add_argument("--now", type=_timestamp)
    sub.choices["pipeline"].add_argument("--end", type=_timestamp)
    sub.choices["backfill"].add_argument("--start", type=_timestamp, required=True)
    sub.choices["backfill"].add_argument("--end", type=_timestamp, required=True)
    rep = sub.add_parser("report")
    rep.add_argument("--root", required=True)
    rep.add_argument("--run-id")
    rep.add_argument("--multi-file", action="store_true")
    args = parser.parse_args(argv)

    from cdrlake.plans import extract, report
    from cdrlake.session import build_session
    spark = build_session(app_name=f"cdrlake-{args.command}")
    single = not args.multi_file
    if args.command == "report":
        result = report.report_job(spark, args.root, args.run_id, single_file=single).__dict__
        print(json.dumps(_jsonable(result)))
        return 0
    calls, customers = _sources(spark, args)
    if args.command == "extract":
        result = extract.extract_job(spark, calls, customers, args.root, args.mode, args.now,
                                     args.hours, args.run_id, single).__dict__
        print(json.dumps(_jsonable(result)))
    elif args.command == "pipeline":
        row = report.extract_then_report(spark, calls, customers, args.root, args.end,
                                         args.hours, args.run_id, single).first().asDict()
        print(json.dumps(_jsonable(row)))
    else:
        for row in extract.extract_backfill(spark, calls, args.root, args.start, args.end,
                                            args.hours, single).orderBy("window_start").collect():
            print(json.dumps(_jsonable(row.asDict())))
    return 0
