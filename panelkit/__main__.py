"""Run one job from the command line and write its result as Parquet.

    python -m panelkit features:lag_features /data/tables /data/out/lag_features

The job is named as ``module:function`` within ``panelkit.plans``; it is
called with the active Spark session and the input folder, and its result is
written to the output folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function in panelkit.plans, e.g. features:lag_features")
    parser.add_argument("tables_dir", help="folder holding one Parquet table per input")
    parser.add_argument("output", help="folder to write the job's result to (Parquet)")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(f"panelkit.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"panelkit {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
