"""Command line: list the published results, or run one and write or show it.

    python -m cohortwise list
    python -m cohortwise run cohort_retention /data/tables --output /data/out/cohort_retention
    python -m cohortwise run unit_economics /data/tables --show 20 --checkpoint-dir /shared/ckpt
    python -m cohortwise run stream_daily_revenue /data/tables --work-dir /shared/daily_revenue
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortwise import jobs


def published() -> dict:
    """Every public function of :mod:`cohortwise.jobs` taking ``(spark, base)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the published results")
    run = sub.add_parser("run", help="compute one result")
    run.add_argument("name")
    run.add_argument("tables_dir", help="folder holding the input tables")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    run.add_argument("--work-dir", help="folder where a load or stream keeps its progress, to go on from there next time")
    args = parser.parse_args(argv)

    results = published()
    if args.command == "list":
        for name in sorted(results):
            doc = (results[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.name not in results:
        parser.error(f"unknown result {args.name!r}; see 'list'")
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    if options and "work_dir" not in inspect.signature(results[args.name]).parameters:
        parser.error(f"{args.name} keeps no progress, so it takes no --work-dir")

    from cohortwise.session import build_session

    spark = build_session(args.master, app_name=f"cohortwise-{args.name}")
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = results[args.name](spark, args.tables_dir, **options)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
