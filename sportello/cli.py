"""Command-line interface: ``python -m sportello JOB --source FOLDER [options]``."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from sportello.jobs import discover_jobs
from sportello.marts.flows import Grain
from sportello.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Grain: {"choices": get_args(Grain)},
}
OPTION_HELP = {
    "source": "folder with the tables as NAME.parquet, a warehouse of them, or catalog:DATABASE",
    "target": "folder for stored tables or files (default: a new one under spark.checkpoint.dir)",
    "as_of": "the date that ages and trailing periods refer to (default: today in UTC)",
    "run_id": "a name for this rebuild; give it again to finish a rebuild that stopped",
    "database": "catalog database in which to publish the tables as views",
    "completed_only": "count only completed transactions as customer activity",
    "active_only": "leave churned customers out of package revenue",
    "grain": "whether the monthly mart merges the years (default) or keeps them apart",
}


def build_parser(jobs: Jobs | None = None) -> ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = ArgumentParser(prog="sportello", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    return parser


def _add_options(subparser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    today = datetime.now(timezone.utc).date()
    for parameter in parameters:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=today if parameter.name == "as_of" else parameter.default,
            help=OPTION_HELP.get(parameter.name, "(default: %(default)s)"),
            **ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )
    subparser.add_argument(
        "--output", help="write the result to this new folder, not to the screen"
    )
    subparser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sportello").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
