"""Command-line interface. Options are generated from each job's signature, and help text from its docstring."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from farelake.commands import COMMANDS
from farelake.feeds import Feed, Month, feed_named
from farelake.session import get_session
from farelake.sources.database import Database

MAX_DISPLAY_ROWS = 50

# Read database credentials from the environment so they do not appear in process listings.
CREDENTIAL_ENV_VARS = {"user": "FARELAKE_DB_USER", "password": "FARELAKE_DB_PASSWORD"}

_ARG_PARSERS = {
    Feed: (feed_named, "FEED"),
    Month: (Month.parse, "YYYY-MM"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Database: (str, "JDBC_URL"),
}


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if type_hint is bool:
        parser.add_argument(flag, action="store_true")
        return
    nargs = "+" if get_origin(type_hint) is Sequence else None
    value_type = (
        get_args(type_hint)[0]
        if get_origin(type_hint) in (Sequence, UnionType)
        else type_hint
    )
    converter, metavar = _ARG_PARSERS.get(value_type, (value_type, None))
    default = parameter.default
    parser.add_argument(
        flag,
        type=converter,
        nargs=nargs,
        metavar=metavar,
        required=default is parameter.empty,
        default=argparse.SUPPRESS,
        help=(
            f"default: {default}"
            if isinstance(default, str | int | float | date)
            else None
        ),
    )


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_group = common_parser.add_argument_group("for all commands")
    common_group.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    common_group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_group.add_argument(
        "--save-to", metavar="FOLDER", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        "farelake", description="Taxi trip pipelines on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[common_parser]
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _run_job(spark: SparkSession, job: Callable, options: dict) -> object:
    if "database" in options:
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        options = {
            **options,
            "database": Database(spark, options["database"], credentials),
        }
    return (
        job(spark, **options)
        if "spark" in inspect.signature(job).parameters
        else job(**options)
    )


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    command, master, spark_conf, output_path = map(
        options.pop, ("command", "master", "conf", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    spark = get_session(master, dict(setting.split("=", 1) for setting in spark_conf))
    result = _run_job(spark, commands[command], options)
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
