"""Command line: ``python -m hearthline JOB TABLE_FOLDER [--rows N] [--out FOLDER] [--warehouse FOLDER] [--csv FILE...]``.

Runs one job of :mod:`hearthline.jobs` over a folder of ``<table>.parquet``
datasets and prints (or writes) its result.
"""

from __future__ import annotations

import argparse
import inspect

from hearthline import jobs
from hearthline.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main() -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m hearthline")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    parser.add_argument("--warehouse", dest="root", help="existing or new warehouse folder, for jobs that write one")
    parser.add_argument("--csv", dest="files", nargs="+", help="delivered feed files, for warehouse_delivery")
    args = parser.parse_args()
    given = {name: value for name in ("root", "files") if (value := getattr(args, name))}
    if unknown := given.keys() - inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(f"hearthline-{args.job}")
    result = known[args.job](spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
