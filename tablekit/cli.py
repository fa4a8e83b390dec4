"""Run a job by name and write its result.

    spark-submit --py-files tablekit.zip tablekit/cli.py JOB TABLES_DIR OUTPUT_DIR [--format parquet]
    python -m tablekit --list

Every ``run_<job>`` function of the job and stream modules is a job; its result is written to
OUTPUT_DIR in the chosen format (Parquet by default, which keeps arrays and structs), and the number
of rows is printed.

Where the tables are still raw files, ``--raw`` loads them into TABLES_DIR first, once for each table:

    python -m tablekit books_per_author TABLES_DIR OUTPUT_DIR --raw books=/data/books.csv

A table whose parts have files of their own takes one for each part, such as
``--raw interaction_labels/train=/data/labels.csv``.

Jobs on a database take its address, table and user as options. The password comes from the
environment variable DATABASE_PASSWORD, so that it shows in no process list.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekit.plans import (
    authors_db,
    books,
    clustering,
    counties,
    customers,
    documents,
    interactions,
    model_choice,
    naive_bayes,
    nearest_restaurants,
    orders,
    people,
    points,
    ratings,
    recommender,
    reorders,
    restaurants,
    shipments,
    similar_movies,
    table_profiles,
    trees,
    weather,
)
from tablekit.plans.raw_files import load_raw_files
from tablekit.streaming import orders as orders_stream
from tablekit.streaming import ratings as ratings_stream
from tablekit.streaming import restaurants as restaurants_stream

MODULES = [
    orders, people, ratings, recommender, counties, books, authors_db, restaurants, weather,
    points, naive_bayes, trees, clustering, interactions, documents, shipments, model_choice, customers, similar_movies,
    nearest_restaurants, reorders, table_profiles, orders_stream, ratings_stream, restaurants_stream,
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All jobs by name: the ``run_`` functions of the job and stream modules."""
    found = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.startswith("run_") and callable(value) and value.__module__ == module.__name__:
                found[name[len("run_"):]] = value
    return dict(sorted(found.items()))


def raw_paths(options: list[str]) -> dict[str, str | dict[str, str]]:
    """The paths of raw files by table, from ``table=path`` and ``table/part=path``."""
    paths: dict[str, str | dict[str, str]] = {}
    for option in options:
        table, _, path = option.partition("=")
        table, _, part = table.partition("/")
        if part:
            paths.setdefault(table, {})[part] = path
        else:
            paths[table] = path
    return paths


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablekit", description="Run a tablekit job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output_dir", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--raw", action="append", default=[], metavar="TABLE=PATH", help="raw files to load as a table first")
    parser.add_argument("--url", help="address of the database, for jobs on one")
    parser.add_argument("--table", help="table in the database")
    parser.add_argument("--user", help="user of the database")
    parser.add_argument("--partitions", type=int, help="partitions to spread rows over, for jobs that do so")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if "url" in signature(available[args.job]).parameters and not args.url:
        parser.error(f"{args.job} works on a database and needs its address as --url")
    spark = SparkSession.builder.appName(f"tablekit {args.job}").getOrCreate()
    load_raw_files(spark, raw_paths(args.raw), args.tables_dir)
    options = {name: value for name in ("url", "table", "partitions") if (value := getattr(args, name))}
    if args.user:
        options["properties"] = {"user": args.user, "password": os.environ.get("DATABASE_PASSWORD", "")}
    result = available[args.job](spark, args.tables_dir, **options)
    written = Observation("written")
    result = result.observe(written, F.count(F.lit(1)).alias("rows"))
    result.write.mode(args.mode).format(args.format).save(args.output_dir)
    print(f"{args.job}: {written.get['rows']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
