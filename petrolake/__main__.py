"""Command line for the lakehouse jobs and streams.

    python -m petrolake refresh --landing s3a://bucket/landing --lake s3a://bucket/lake
    python -m petrolake bronze  --landing PATH --lake ROOT [--format delta]
    python -m petrolake silver  --lake ROOT
    python -m petrolake gold    --lake ROOT
    python -m petrolake reports --lake ROOT
    python -m petrolake telemetry --source DIR --bronze PATH --checkpoint PATH [--continuous]

Run it with ``spark-submit`` or any Python that can start a Spark session;
the session's settings (master, ``spark.checkpoint.dir``, connectors) come
from the environment as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from petrolake.plans import jobs
from petrolake.sources import Lake
from petrolake.streaming import telemetry
from petrolake.streaming.files import run_to_end


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="petrolake", description="Well lakehouse jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "bronze", "silver", "gold", "reports"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True, help="root location of the bronze/silver/gold tables")
        p.add_argument("--format", default="parquet", help="table format (parquet, delta, ...)")
        if name in ("refresh", "bronze"):
            p.add_argument("--landing", required=True, help="landing Parquet file or folder")
    p = sub.add_parser("telemetry")
    p.add_argument("--source", required=True, help="folder receiving reading message files")
    p.add_argument("--bronze", required=True, help="bronze readings table location")
    p.add_argument("--checkpoint", required=True, help="stream checkpoint location")
    p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"petrolake-{args.command}").getOrCreate()
    if args.command == "telemetry":
        query = telemetry.start_readings_ingest(
            spark, args.source, args.bronze, args.checkpoint,
            max_files_per_trigger=args.max_files, available_now=not args.continuous,
        )
        run_to_end(query)
        return
    lake = Lake(args.lake, args.format)
    if args.command == "refresh":
        jobs.medallion_refresh(spark, args.landing, lake).show(truncate=False)
    elif args.command == "bronze":
        jobs.run_bronze(spark, args.landing, lake)
    elif args.command == "silver":
        print(f"silver rows: {jobs.run_silver(spark, lake)}")
    elif args.command == "gold":
        jobs.run_gold(spark, lake)
    elif args.command == "reports":
        for name, df in jobs.gold_reports(spark, lake).items():
            print(name)
            df.show(truncate=False)


if __name__ == "__main__":
    main()
