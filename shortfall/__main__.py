"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files shortfall.zip shortfall/__main__.py risk_scores /data/sources --output /data/out/scores
    python -m shortfall top_risk_groups /data/sources --master "local[8]" --show 20

Any job in ``shortfall.plans.jobs`` that takes a session and the source
folder can be named. Under ``spark-submit`` the cluster's master and
settings apply; ``--master`` sets one for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shortfall.plans import jobs
from shortfall.session import build_session


def job_names() -> list[str]:
    """Public functions of ``jobs`` whose first two parameters are the session and the source folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shortfall", description=__doc__.splitlines()[0])
    names = job_names()
    parser.add_argument("job", choices=names, metavar="job", help="one of: " + ", ".join(names))
    parser.add_argument("source_dir", help="folder holding <table>.parquet or <table>.csv for each raw source")
    parser.add_argument("--output", help="write the result here as Parquet, overwriting")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--as-of", help="score as of this date (YYYY-MM-DD), for jobs that depend on one")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.as_of and "as_of" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} does not depend on a date")

    spark = build_session(args.master, app_name=f"shortfall-{args.job}")
    result = job(spark, args.source_dir, **({"as_of": args.as_of} if args.as_of else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
