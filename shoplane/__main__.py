"""Run one job from the command line and write its result as Parquet.

    python -m shoplane plans.reports.product_statistics /data/shop /data/out/product_statistics

The job is named by its module under ``shoplane`` and its function, which
takes (spark, tables_folder) and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from shoplane.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplane", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under shoplane, e.g. plans.reports.product_statistics")
    parser.add_argument("tables", help="folder holding the shop tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shoplane.{module_name}"), function_name)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
