"""Run a job from the command line.

    python -m tidepool list
    python -m tidepool run <job> <data_dir> [--out PATH] [--show N] [--master URL]

A job is any public function of ``tidepool.plans`` modules taking
``(spark, data_dir)`` and returning a DataFrame.  Results are shown or written as Parquet to a new
path (an existing path is never replaced).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from tidepool.session import build_session

PLAN_MODULES = ["clicks", "words", "streams", "ratings", "recommend", "cells", "misc", "reports", "trends", "insights"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tidepool.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "'DataFrame'")
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m tidepool list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
