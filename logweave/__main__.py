"""Run one report over a tables folder and write its result.

    python -m logweave clicks.click_top_keywords /data/tables /data/out/top_keywords

The report is named as ``<module>.<function>`` of ``logweave.plans``; the
result is written as Parquet (or ``--format csv|json``), replacing what is
at the output path.  Settings such as ``spark.checkpoint.dir`` come from the
usual ``spark-submit --conf`` options.
"""

from __future__ import annotations

import argparse
import importlib

from logweave.session import build_session


def resolve(name: str):
    """The report function ``logweave.plans.<module>.<function>``."""
    module, _, function = name.rpartition(".")
    if not module or not function.isidentifier():
        raise SystemExit(f"report must look like module.function, got {name!r}")
    return getattr(importlib.import_module(f"logweave.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logweave", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="module.function of logweave.plans, e.g. ratings.top_rated_movies")
    parser.add_argument("tables", help="folder holding one <name>.parquet per table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = build_session(app=f"logweave {args.report}")
    result = resolve(args.report)(spark, args.tables)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
