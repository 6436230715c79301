"""Run one job from the command line and write its result.

    python -m shelfscope plans.photo_jobs.audit_photos /data/shelf --out /data/out/audits

The job is named by its module path under ``shelfscope`` and function name;
it is called with a session and the folder holding the tables, and its rows
are written to ``--out`` in ``--format`` (Parquet by default), replacing
earlier output. Without ``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import importlib

from shelfscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under shelfscope, e.g. plans.uploads.daily_flag_counts")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shelfscope.{module_name}"), func_name)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


def build_session_from_submit():
    """The session of a submitted application, with the jobs' recommended settings."""
    from pyspark.sql import SparkSession

    from shelfscope.session import RECOMMENDED_CONF, ship_package
    builder = SparkSession.builder.appName("shelfscope")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


if __name__ == "__main__":
    main()
