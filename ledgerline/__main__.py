"""Run one ledgerline job from the command line.

    python -m ledgerline JOB TABLES_DIR [--output PATH] [--show N]

or, on a cluster, ``spark-submit`` a script that calls :func:`main`.  The
job reads its input tables from TABLES_DIR; its result is written as
Parquet to PATH (replacing it) or its first N rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.jobs import files, market, normalized, pipeline, reports, streams, warehouse

JOB_MODULES = [warehouse, reports, normalized, market, files, streams, pipeline]


def available_jobs() -> dict:
    """Every public job of the job modules: functions of ``(spark, tables_dir)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one ledgerline job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the input tables as NAME.parquet")
    parser.add_argument("--output", help="write the result as Parquet here, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if result.isStreaming:
        parser.error(f"{args.job} returns a stream; start it from ledgerline.streaming instead")
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
