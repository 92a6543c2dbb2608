"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from ridemill.catalog import JOBS, TOOLS
from ridemill.session import get_or_create_session
from ridemill.sources.tables import save_rows


def _add_job_subparser(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds ``job``, its arguments, ``output`` and ``show``."""
    parser = argparse.ArgumentParser(
        prog="ridemill", description="Run a trip-record job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*TOOLS, *JOBS):
        _add_job_subparser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridemill").setLevel(logging.INFO)
    result_df = job(get_or_create_session(), **arguments)
    if output_path:
        save_rows(result_df, output_path)
    else:
        result_df.show(num_rows, truncate=False)
