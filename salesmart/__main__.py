"""Command line for the loads, for use under spark-submit.

    spark-submit --py-files salesmart.zip -m salesmart load \\
        --input-dir s3://bucket/landing --fact-table sales.sales_fact \\
        --fact-location s3://bucket/warehouse/sales_fact [--strict] [--partition-by-month]

    spark-submit ... -m salesmart stream --input-dir s3://bucket/landing \\
        --output s3://bucket/stream/sales_fact [--until-caught-up]

`load --new-files-only` loads the files that no earlier load took, and rewrites only the months
that they change. The stream joins each order line with the headers and targets landed when
its file did. It writes fact rows under kind=fact and rejected lines under kind=reject.

Table locations default to folders under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart import jobs
from salesmart.plans.incremental import IncrementalTarget, load_new_files
from salesmart.plans.load import LoadTarget, load_sales_fact
from salesmart.streaming.as_of import start_current_sales_fact_stream
from salesmart.streaming.load import StreamPaths, await_all


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="replace the sales fact table from a landing folder")
    load.add_argument("--input-dir", required=True)
    load.add_argument("--fact-table", required=True)
    load.add_argument("--fact-location")
    load.add_argument("--reject-table")
    load.add_argument("--reject-location")
    load.add_argument("--strict", action="store_true", help="refuse input with unreadable lines or one-sided order ids")
    load.add_argument(
        "--partition-by-month", action="store_true", help="write the fact table in one folder per order_period"
    )

    load.add_argument(
        "--new-files-only", action="store_true", help="load only files that no earlier such load took; the tables are views"
    )

    stream = sub.add_parser("stream", help="append order-line files to a fact folder as they land")
    stream.add_argument("--input-dir", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint")
    stream.add_argument("--until-caught-up", action="store_true", help="process the files present, then stop")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"salesmart-{args.command}").getOrCreate()
    root = jobs.work_dir(spark) + "/salesmart"
    if args.command == "load":
        name = args.fact_table.replace(".", "_")
        if args.new_files_only:
            if args.strict or args.reject_location:
                raise SystemExit("--new-files-only takes neither --strict nor --reject-location")
            new = IncrementalTarget(
                args.fact_table, args.reject_table or f"{args.fact_table}_rejects", args.fact_location or f"{root}/tables/{name}"
            )
            print(f"{args.fact_table}: {load_new_files(spark, args.input_dir, new).count()} rows")
            return 0
        target = LoadTarget(
            fact_table=args.fact_table,
            fact_location=args.fact_location or f"{root}/tables/{name}",
            reject_table=args.reject_table or f"{args.fact_table}_rejects",
            reject_location=args.reject_location or f"{root}/tables/{name}_rejects",
            fact_partition_by=("order_period",) if args.partition_by_month else (),
        )
        rows = load_sales_fact(spark, args.input_dir, target, strict=args.strict).count()
        print(f"{args.fact_table}: {rows} rows")
        return 0
    checkpoint = args.checkpoint or f"{root}/streams/{args.output.rstrip('/').split('/')[-1]}"
    output = StreamPaths(output=args.output, checkpoint=checkpoint)
    await_all(start_current_sales_fact_stream(spark, args.input_dir, output, available_now=args.until_caught_up))
    return 0


if __name__ == "__main__":
    sys.exit(main())
