"""Run one named job from the command line.

    python -m shoplens --list
    python -m shoplens city_spend /data/merchant --show 20
    python -m shoplens top_hot_pot_shops /data/merchant --out /data/reports/hot_pot --format csv

A job is any function of ``shoplens.plans`` that takes ``(spark, data_dir)``.
Without ``--out`` the first rows are shown; with it the whole result is
written by the executors, never collected to the driver.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import shoplens.plans


def jobs() -> dict[str, Callable]:
    """Every job of ``shoplens.plans``, by name."""
    found = {}
    for info in pkgutil.iter_modules(shoplens.plans.__path__):
        module = importlib.import_module(f"shoplens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not extra_required:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0:1]
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try --list")

    from shoplens.session import build_session

    spark = build_session(args.master, app_name=f"shoplens-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
