"""Run a named job from the command line.

    python -m tessera JOB TABLES_DIR [--out FOLDER] [--show N] [--master URL]
    python -m tessera --list

With --out the result is written as Parquet (overwriting FOLDER); otherwise the first N rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import (books, heroes, logs, movies, people, purchases, recommend,
                           regression, similarity, weather)
from tessera.session import build_session

MODULES = (books, heroes, logs, movies, people, purchases, recommend, regression, similarity,
           weather)


def named_jobs() -> dict:
    """Every public function of the plan modules that takes (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {' '.join((jobs[name].__doc__ or '').split())[:100]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (see --list)")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if isinstance(result, tuple):
        result = result[0]
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
