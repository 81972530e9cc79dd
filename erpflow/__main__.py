"""Run one job from the command line (for example under ``spark-submit``).

    python -m erpflow inventory.abc_xyz_build /data/erp --output /data/out/abc_xyz
    spark-submit --py-files erpflow.zip -m erpflow finance.monthly_pnl /data/erp

The job is ``<module>.<function>`` of :mod:`erpflow.plans` (or ``streaming.<function>``).
Its result is written as Parquet to ``--output`` when given, otherwise its row
count is printed. ``--warehouse`` sets where built tables go.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    package = "erpflow.streaming.jobs" if module_name == "streaming" else f"erpflow.plans.{module_name}"
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="erpflow", description="Run one erpflow job.")
    parser.add_argument("job", help="<module>.<function>, e.g. inventory.abc_xyz_build")
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet extracts")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--warehouse", help="folder for the tables the job builds")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"erpflow {args.job}").getOrCreate()
    run = resolve(args.job)
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(run).parameters:
        kwargs["warehouse"] = args.warehouse
    result = run(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
