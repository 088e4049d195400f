"""Run one job from the command line and store or show its result.

    python -m curbwatch operators.reports:violation_reports_job --tables /data/tables \\
        --output /data/out/violation_reports

The job is named as ``<module under curbwatch>:<function>``; the function takes
``(spark, tables_dir)`` and returns a DataFrame. With ``--output`` the result is
written as Parquet (or ``--format``); without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from curbwatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m curbwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, for example operators.reports:violation_reports_job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result; shows rows when omitted")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"curbwatch.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
