"""Run one job from the command line and write its result.

    spark-submit --py-files chartpulse.zip chartpulse/__main__.py position_changes /data/chart --output /out/changes
    python -m chartpulse --list

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply) with the web UI off; the recommended settings are added where they are
unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from chartpulse.plans import channels, features, media, modelling, ranks, streams, training
from chartpulse.session import RECOMMENDED_CONF

_MODULES = (ranks, channels, media, modelling, features, training, streams)


def jobs() -> dict:
    """Every public ``(spark, data_dir) -> DataFrame`` job function of the plans package, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chartpulse", description="Run a chartpulse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="new folder for the result (Parquet unless --format says otherwise)")
    parser.add_argument("--format", default="parquet", help="output format, e.g. parquet, csv, json")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir or args.job not in available:
        parser.error("give a job from --list and a data folder")
    builder = SparkSession.builder.appName(f"chartpulse-{args.job}").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(args.output)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
