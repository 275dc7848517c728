"""Run one job over a folder of tables and store its result.

    spark-submit --py-files geofleet.zip geofleet/__main__.py JOB TABLES_DIR OUTPUT [--format parquet]
    python -m geofleet --list
    python -m geofleet serve --source POSITIONS --sink RESULTS --catalog FILE --checkpoint FOLDER

The session comes from the environment (spark-submit or the defaults);
``spark.checkpoint.dir`` should name a shared durable folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from geofleet import plans, streaming
from geofleet.plans import dashboard, feed, fences, processor, topic, traffic, zones
from geofleet.streaming import service


def jobs() -> dict:
    """Every job taking (spark, tables_dir), by name."""
    found = {}
    for module in (feed, topic, fences, processor, dashboard, traffic, zones, streaming.jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["serve"]:
        from pyspark.sql import SparkSession

        service.serve(SparkSession.builder.appName("geofleet processor").getOrCreate(), argv[1:]).awaitTermination()
        return
    parser = argparse.ArgumentParser(prog="geofleet", description=plans.__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a job name from --list, a tables folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"geofleet {args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.format(args.format).save(args.output)
