"""Command line: run one job over a folder of tables.

    python -m safra monthly_price_change /data/warehouse --show 20
    python -m safra clean_quotes /data/warehouse --out /data/exports/clean_quotes
    python -m safra load_warehouse /data/tables --warehouse /data/warehouse
    python -m safra --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from safra import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="safra", description="Run a safra job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet data sets")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--warehouse", help="folder that keeps what warehouse jobs add to the tables, also for later runs")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.folder or args.job not in job_names():
        parser.error("give a job name from --list and a folder")
    job = getattr(jobs, args.job)
    accepted, options = inspect.signature(job).parameters, {}
    if args.warehouse:
        if "warehouse" not in accepted:
            parser.error(f"{args.job} does not write to a warehouse")
        now = dt.datetime.now().replace(microsecond=0)
        stamps = {"snapshot_id": now.strftime("%Y%m%d_%H%M%S"), "loaded_at": now, "updated_at": now}
        options = {"warehouse": args.warehouse} | {k: v for k, v in stamps.items() if k in accepted}
    from safra.session import build_session
    spark = build_session(master=args.master)
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
