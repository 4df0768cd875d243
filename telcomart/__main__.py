"""Command line: ``python -m telcomart <job> <source_dir> [--show N]``.

Runs one job over the raw tables in ``source_dir`` and prints up to N rows
of its result (for publishing jobs, what they stored). ``python -m
telcomart list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from telcomart import jobs
from telcomart.session import build_session


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="telcomart")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job or missing source_dir; try 'list' ({len(available)} jobs)")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"telcomart-{args.job}")
    result = available[args.job](spark, args.source_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
