"""Command-line interface: ``python -m rollbook <job> --data-dir ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from rollbook.catalog import Job, all_jobs, summary
from rollbook.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_ARG_PARSERS = {int: int, date: date.fromisoformat, datetime: _parse_timestamp}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_ARG_PARSERS.get(parameter.annotation, str),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse the arguments, run the selected job, and write or print its result."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(option) for option in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)

    result = jobs[job_name](build_session(f"rollbook {job_name}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows)
