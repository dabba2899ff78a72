"""Command line: list the jobs, or run one over a folder of tables.

    python -m cardiolens list
    python -m cardiolens run train_risk_model /shared/heart-tables --out /shared/results/train_metrics
"""

from __future__ import annotations

import argparse
import inspect
import sys
from typing import Callable

from cardiolens import presets
from cardiolens.plans import catalog, drift, intake, patients, preprocessing, register, rules, scoring, training, upload
from cardiolens.streaming import intake as intake_stream
from cardiolens.streaming import requests as request_stream

_MODULES = [patients, rules, intake, scoring, training, register, preprocessing, upload, drift, catalog, intake_stream, request_stream]


def jobs() -> dict[str, Callable]:
    """Public functions of the job modules that take (spark, source) and
    return a DataFrame, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns_table = signature.return_annotation in ("DataFrame", "'DataFrame'") or getattr(
                signature.return_annotation, "__name__", "") == "DataFrame"
            if [p.name for p in params[:2]] == ["spark", "source"] and len(required) == 2 and returns_table:
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardiolens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding one Parquet dataset per table")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20, help="rows to show when no --out is given")
    csv = sub.add_parser("train-csv", help="train on CSV files of unknown shape and show what became of their columns")
    csv.add_argument("path", help="headed CSV file or folder")
    csv.add_argument("workspace", help="folder for the model, its report and its other tables")
    csv.add_argument("--target", help="column to predict; by default found by its name")
    csv.add_argument("--exclude", nargs="*", default=[], help="columns to leave out, such as identifiers")
    csv.add_argument("--test-size", type=float, default=presets.TEST_SIZE)
    csv.add_argument("--trees", type=int, default=presets.UPLOAD_FOREST_TREES)
    csv.add_argument("--seed", type=int, default=presets.DEFAULT_SEED)
    args = parser.parse_args(argv)
    if args.command == "train-csv":
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("cardiolens-train-csv").getOrCreate()
        upload.train_csv(spark, args.path, args.workspace, args.target, args.exclude, args.test_size, args.trees,
                         args.seed).show(1000, truncate=False)
        return 0
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; try: python -m cardiolens list", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"cardiolens-{args.job}").getOrCreate()
    result = table[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0
