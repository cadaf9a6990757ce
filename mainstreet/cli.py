"""Command-line interface: ``python -m mainstreet <job> <data folder> [options]``.

Each job's options are generated from its keyword-only parameters, and its help from its docstring.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from mainstreet.plans import (
    businesses,
    city_files,
    coverage,
    extraction,
    harvests,
    market,
    planning,
    quality,
    reports,
    streams,
    upkeep,
)
from mainstreet.runtime import build_session

_JOB_MODULES = (
    planning,
    extraction,
    harvests,
    city_files,
    reports,
    quality,
    coverage,
    market,
    businesses,
    upkeep,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mainstreet", description="Run one Mainstreet job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--result",
            help="new folder for the returned rows as Parquet; else a few are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=parameter.default,
                    # Without --output, a job would write to scratch space that is deleted on exit.
                    required=parameter.name == "output",
                    help=None if parameter.default is None else "default: %(default)s",
                    **_get_argument_options(parameter.annotation),
                )
    return parser


def _get_argument_options(annotation) -> dict:
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = get_jobs()[options.pop("job")]
    result_path = options.pop("result")
    result_df = job(spark or build_session(), options.pop("data_dir"), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
