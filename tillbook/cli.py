"""Run any job from the command line: ``python -m tillbook JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import get_type_hints

from tillbook.jobs import Job, get_all_jobs
from tillbook.operators.payroll import SalaryAdjustment
from tillbook.session import build_session
from tillbook.sources.tables import EXPORT_FORMATS, export_table


def number(text: str) -> Decimal:
    """Parse an argument as a ``Decimal``, raising ``ValueError`` if it is invalid."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def adjustment(text: str) -> SalaryAdjustment:
    """Parse a ``ROLE=PERCENT`` argument into a salary adjustment."""
    role, percent = text.split("=")
    return SalaryAdjustment(role, number(percent))


# ``add_argument`` keyword arguments for each supported job parameter type.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Decimal: {"type": number},
    Sequence[SalaryAdjustment]: {
        "type": adjustment,
        "nargs": "+",
        "metavar": "ROLE=PERCENT",
    },
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="tillbook", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job, then write its result to ``--output`` if given, or print its first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, output, output_format = (
        args.pop(key) for key in ("job", "output", "output_format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    result_df = job(build_session(), **args)
    if output:
        export_table(result_df, output, output_format)
    else:
        result_df.show(50, truncate=60)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "data_dir", help="a folder of <table>.parquet; reports also take a shop"
    )
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE[type_hints[parameter.name]],
        )
    subparser.add_argument("--output", help="a new folder for the whole result")
    subparser.add_argument(
        "--output-format", choices=list(EXPORT_FORMATS), default="parquet"
    )
