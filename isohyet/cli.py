"""Command-line interface with one subcommand per job and one option per keyword argument."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import textwrap
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from isohyet.functions.clock import LocalTime, as_datetime
from isohyet.plans import (
    climate,
    extracts,
    ingest,
    learning,
    live,
    network,
    nowcasting,
    reports,
    steps,
    storms,
    upkeep,
)
from isohyet.session import build_session
from isohyet.sources.tables import write_table

_MODULES = (
    reports,
    ingest,
    upkeep,
    extracts,
    climate,
    storms,
    nowcasting,
    network,
    learning,
    live,
    steps,
)

# Keyword arguments to ``add_argument`` for each supported type annotation.
_OPTION_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    LocalTime: {"type": as_datetime, "metavar": "YYYY-MM-DDThh:mm:ss"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, object]: {"type": json.loads, "metavar": "JSON"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isohyet", description="Run a job over the tables of a source."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="a folder of tables, catalog:<database> or a JDBC URL"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        type_hints = typing.get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                default=argparse.SUPPRESS,
                help=(
                    None
                    if default is None
                    else f"default: {textwrap.shorten(str(default), 60)}"
                ),
                **_get_option_kwargs(type_hints[option]),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("isohyet").setLevel(logging.INFO)
    name, source, output_path = (options.pop(key) for key in ("job", "source", "save"))
    result_df = discover_jobs(modules)[name](
        build_session(f"isohyet {name}"), source, **options
    )
    if output_path:
        write_table(result_df, output_path)
    else:
        result_df.show(truncate=40)


def _get_option_kwargs(annotation: object) -> dict:
    for option_type, kwargs in _OPTION_KWARGS_BY_TYPE.items():
        if annotation in (option_type, option_type | None):
            return kwargs
    raise TypeError(f"no command-line form for {annotation}")
