"""Run one report over a folder of input tables and write it as Parquet.

Usage: ``python -m sitelens REPORT TABLES_DIR OUTPUT_DIR`` (or the same
arguments to ``spark-submit`` with this module's file).  ``REPORT`` is the
name of a function in ``sitelens.jobs``; ``--list`` prints the names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sitelens import jobs
from sitelens.session import build_session


def reports() -> dict:
    """Report name to job function: every public function of ``sitelens.jobs``
    taking a session and a table folder."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sitelens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the report names and exit")
    args = parser.parse_args(argv)
    known = reports()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not (args.report and args.tables_dir and args.output_dir):
        parser.error("REPORT, TABLES_DIR and OUTPUT_DIR are required")
    if args.report not in known:
        parser.error(f"unknown report {args.report!r}; see --list")
    spark = build_session(f"sitelens-{args.report}")
    known[args.report](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
