"""Run one job from the command line and store its result.

    python -m tablewash <job> <folder> <output>            # or through spark-submit
    python -m tablewash --list

``folder`` holds the stored tables as ``<name>.parquet``; the job's result is written
to ``output`` as Parquet (replacing it). The session comes from the environment, so
cluster settings given to ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablewash.plans import jobs


def available_jobs() -> dict:
    """Every public ``(spark, folder)`` job defined in :mod:`tablewash.plans.jobs`."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewash", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder of stored tables")
    parser.add_argument("output", nargs="?", help="where to write the job's result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablewash {args.job}").getOrCreate()
    registry[args.job](spark, args.folder).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
