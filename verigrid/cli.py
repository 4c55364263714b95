"""Run a job from the command line. Every job is a subcommand, and its parameters are the options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from verigrid.operators.grid import Grid
from verigrid.plans import (
    calibration,
    countries,
    forecasts,
    observations,
    pairs,
    profiling,
    refresh,
    replication,
    scores,
    stations,
    surfaces,
    verification,
    warehouse,
)
from verigrid.runtime import build_session
from verigrid.settings import Country
from verigrid.sources.locations import DataSource, Location
from verigrid.streaming import forecasts as forecast_streams
from verigrid.streaming import observations as report_streams

_JOB_MODULES = (
    verification,
    countries,
    warehouse,
    refresh,
    observations,
    stations,
    forecasts,
    pairs,
    surfaces,
    scores,
    calibration,
    replication,
    profiling,
    report_streams,
    forecast_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job selected on the command line and save or print its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    save_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("verigrid").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="verigrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_get_argument_options(parameter)
            )
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        common.add_argument(
            "--show", metavar="N", type=int, default=20, help="else print N rows"
        )
        common.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        common.add_argument(
            "--conf", metavar="KEY=VALUE", type=_setting, action="append", default=[]
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the `add_argument` options for a job parameter from its type annotation and default."""
    annotation, options = parameter.annotation, {}
    if parameter.default is parameter.empty:
        options["required"] = True
    elif parameter.default is not None:
        options |= {"default": parameter.default, "help": "default: %(default)s"}
    if annotation in (DataSource, Location, Location | None):
        return options | {"type": _location, "metavar": "PATH_OR_JSON_FILE"}
    if annotation is Grid:
        return options | {"type": _grid, "metavar": "W,E,S,N,SPACING"}
    if annotation is Country:
        return options | {"type": _country, "metavar": "NAME,CODE"}
    if NoneType in get_args(annotation):
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Sequence:
        annotation, options["nargs"] = get_args(annotation)[0], "+"
    return options | {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _location(text: str) -> Any:
    """Load a location config from a `.json` file, or return any other path unchanged.

    Using a config file keeps credentials off the command line.
    """
    return (
        json.loads(Path(text).read_text(encoding="utf-8"))
        if text.endswith(".json")
        else text
    )


def _grid(text: str) -> Grid:
    return Grid(*map(float, text.split(",")))


def _country(text: str) -> Country:
    return Country(*text.rsplit(",", 1))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
