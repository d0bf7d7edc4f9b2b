"""Run one job from the command line.

    python -m unitecon lifetime_value /data/bot --out /data/reports/ltv
    python -m unitecon --list

Without ``--out`` the first rows are printed.  The session takes its settings
from ``spark-submit`` or the environment; set ``spark.checkpoint.dir`` to a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from unitecon import jobs
from unitecon.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="unitecon")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    found = available()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return
    spark = SparkSession.builder.appName(f"unitecon-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
