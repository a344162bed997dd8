"""Run one job over a table folder, or refresh all reports from raw files.

    python -m cartolog list
    python -m cartolog run monthly_editors --tables <folder> --out <uri> [--format parquet|csv]
    python -m cartolog refresh --changesets <xml dump> --periods <csv> --features <map.osm.pbf> --root <folder> --out <uri>

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, checkpoint folder, ...) apply.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartolog.plans import changeset_jobs, entity_jobs, feature_jobs, ingest_jobs, model_jobs, stream_jobs
from cartolog.plans.build import full_refresh
from cartolog.sources.sinks import export_csv

JOB_MODULES = (changeset_jobs, feature_jobs, ingest_jobs, entity_jobs, stream_jobs, model_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function, by name without its ``_job`` suffix."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartolog")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding changesets.parquet, feature_lines.parquet, ...")
    run.add_argument("--out", required=True, help="output folder or URI (must not exist for parquet)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    refresh = sub.add_parser("refresh", help="build, check and export the reports from raw files")
    refresh.add_argument("--changesets", required=True, help="changeset XML dump, plain or bz2")
    refresh.add_argument("--periods", required=True, help="period manifest of the store (CSV)")
    refresh.add_argument("--features", required=True, help="map extract (.pbf) or GeoJSON feature sequence")
    refresh.add_argument("--root", required=True, help="new folder for the tables")
    refresh.add_argument("--out", required=True, help="folder for the CSV reports, written only if every check passes")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.command == "refresh":
        spark = SparkSession.builder.appName("cartolog refresh").getOrCreate()
        built = full_refresh(spark, args.changesets, args.periods, args.features, args.root, args.out)
        print("\n".join(f"{name}: {failures}" for name, failures in built.checks.items()))
        return 0 if built.exported else 1
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"cartolog {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.format == "csv":
        export_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
