"""Command line: run a trip job over a folder of input tables.

    python -m tripmarts build   --data /data/taxi [--out /shared/marts]
    python -m tripmarts monitor --data /data/taxi
    python -m tripmarts run     --data /data/taxi --job dash_top_zones [--save /shared/out]
    python -m tripmarts list

``build`` publishes the marts and fails when a data check fails; ``monitor``
runs freshness and the volume check; ``run`` prints (or saves as Parquet) any
job's result.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from tripmarts.plans import (
    analysis,
    approximate,
    audit,
    dashboard,
    graphs,
    incremental,
    learning,
    marts,
    monitoring,
    streams,
)

_MODULES = (marts, monitoring, dashboard, analysis, audit, approximate, graphs, learning, incremental, streams)


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` job of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmarts", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="load, stage, publish the marts and run the data checks")
    build.add_argument("--data", required=True)
    build.add_argument("--out", help="folder for the marts (default: a new folder under spark.checkpoint.dir)")
    monitor = sub.add_parser("monitor", help="freshness, then the day-over-day volume check")
    monitor.add_argument("--data", required=True)
    run = sub.add_parser("run", help="run one job and show or save its result")
    run.add_argument("--data", required=True)
    run.add_argument("--job", required=True)
    run.add_argument("--save", help="write the result as Parquet to this folder instead of printing it")
    run.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tripmarts-{args.command}").getOrCreate()
    try:
        if args.command == "build":
            report = marts.build_marts(spark, args.data, target=args.out, fail_on_error=False)
            report.show(truncate=False)
            return 1 if report.where("NOT passed").count() else 0
        if args.command == "monitor":
            monitoring.run_monitors(spark, args.data).show(truncate=False)
            return 0
        job = jobs().get(args.job)
        if job is None:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result: DataFrame = job(spark, args.data)
        if args.save:
            result.write.mode("overwrite").parquet(args.save)
        else:
            result.show(args.rows, truncate=False)
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
