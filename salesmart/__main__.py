"""Run one job from the command line.

    python -m salesmart --list
    python -m salesmart category_performance /data/deliveries --show 20
    spark-submit --py-files salesmart.zip -m salesmart fact_sales /data/deliveries --out /data/out/fact

The session comes from `SparkSession.builder.getOrCreate()`, so cluster settings given to
spark-submit apply. With --out the result is written as Parquet (the path must not exist).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart import jobs
from salesmart.session import build_session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run a salesmart job over a folder of deliveries.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding order_lines.parquet and the other deliveries")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session()
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
