"""Command-line interface: `python -m alertworth <job> --input DIR --output DIR [--as-of TIME] ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from alertworth.jobs import JOBS, Job
from alertworth.session import build_session
from alertworth.settings import FIXED_DATE_POLICIES, Gate, Settings, TrailingWindow
from alertworth.sources import files
from alertworth.sources.tables import InputError, Tables
from alertworth.streaming.streams import STREAMS

_OPTION_TYPES = {
    "int": int,
    "float": float,
    "str | None": str,
    "date | None": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("alertworth").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        if args.command == "follow":
            _run_stream(spark, args)
        else:
            _run_job(spark, JOBS[args.command], args)
    except InputError as error:
        raise SystemExit(f"alertworth: {error}") from error


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    """Run a job, write its result to `<output>/results/<job>`, and show the first rows."""
    job_args = {
        **vars(args),
        "data_dir": _tables(spark, args),
        "settings": _build_settings(args),
    }
    result = job(
        spark,
        **{
            name: job_args[name]
            for name in inspect.signature(job).parameters
            if name in job_args
        },
    )
    path = f"{args.output_dir}/results/{args.command}"
    files.write_table(result, path, "parquet")
    spark.read.schema(result.schema).parquet(path).show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _tables(spark, args)
    stream = STREAMS[args.stream](
        tables, args.landing, args.output_dir, _build_settings(args)
    )
    if args.every:
        stream.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        stream.catch_up()
        stream.result().show(truncate=60)


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return Tables(spark, args.data_dir, **dict(args.table))


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="alertworth", description="Judge fraud alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, conflict_handler="resolve"
        )
        parameters = inspect.signature(job).parameters
        _add_common_options(job_parser, with_settings="settings" in parameters)
        for parameter in parameters.values():
            if parameter.name != "output_dir":
                _add_job_option(job_parser, parameter)

    follow_parser = subparsers.add_parser(
        "follow", help="Run a stream on the files that arrive in a landing folder."
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files per streamed table",
    )
    follow_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; otherwise catch up and stop",
    )
    _add_common_options(follow_parser, with_settings=True)
    return parser


def _add_common_options(parser: argparse.ArgumentParser, with_settings: bool) -> None:
    add = parser.add_argument
    add(
        "--input",
        dest="data_dir",
        required=True,
        help="folder with <table>.parquet, or catalog:<database>",
    )
    add(
        "--table",
        type=table_source,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table kept elsewhere",
    )
    add("--output", dest="output_dir", required=True, help="folder to write to")
    add("--master", help="Spark master, if not set by spark-submit")
    if with_settings:
        add(
            "--as-of",
            type=datetime.fromisoformat,
            required=True,
            help="the run's instant; UTC unless it has an offset",
        )
        add(
            "--scope-days",
            type=int,
            help="how far back sheet rows enter the review queue",
        )
        add(
            "--windows",
            type=trailing_window,
            nargs="+",
            metavar="NAME=DAYS",
            help="the precision windows",
        )
        add(
            "--min-precision-pct",
            type=float,
            help="the precision an alert needs to be replayed",
        )
        add(
            "--gate",
            type=gate,
            metavar="RATE,REDUCED_RATE,VOLUME,LOAD",
            help="the escalation thresholds",
        )
        add(
            "--fixed-dates",
            choices=FIXED_DATE_POLICIES,
            help="what rule conversion does with a fixed date",
        )


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a job parameter as a command-line option if its type is supported."""
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation == "Sequence[int]":
        parser.add_argument(
            flag,
            type=int,
            nargs="+",
            default=parameter.default,
            help="default: %(default)s",
        )
    elif parameter.annotation in _OPTION_TYPES:
        converter = _OPTION_TYPES[parameter.annotation]
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def table_source(text: str) -> tuple[str, str]:
    name, source = text.split("=", 1)
    return name, source


def trailing_window(text: str) -> TrailingWindow:
    name, days = text.split("=")
    return TrailingWindow(name, int(days))


def gate(text: str) -> Gate:
    min_rate, reduced_rate, min_tpv, max_load = text.split(",")
    return Gate(float(min_rate), float(reduced_rate), float(min_tpv), int(max_load))
