"""Command-line interface: ``statmart <job> --source <folder> [options]``.

Each job is a subcommand, and each job parameter is an option of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from statmart.jobs import JOBS, Job
from statmart.session import get_session

EXIT_BAD_DATA = 3

_CHECK_REPORTS = (
    "staging_checks",
    "intermediate_checks",
    "dimension_checks",
    "fact_checks",
    "compact_checks",
)
_VIOLATION_LISTS = (
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
)

# SQL predicate for each data quality job. The command fails if any result row matches it.
FAILURE_PREDICATES = {
    "checked_build": "status <> 'ok'",
    "publish_checked": "NOT published",
    "audit_stored_marts": "status = 'error'",
    **dict.fromkeys(_CHECK_REPORTS, "status = 'error'"),
    **dict.fromkeys(_VIOLATION_LISTS, "true"),
}

_OPTION_HELP = {
    "warehouse": "folder of stored tables; without it, anything written goes under spark.checkpoint.dir",
    "selection": "filters that differ from the dashboard's defaults; an empty list clears one",
    "aggregate": "sum, min, max, count or avg",
    "landing": "folder in which new files arrive",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and show or export its result. Return `EXIT_BAD_DATA` if data quality checks fail."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, num_rows, output, file_format = map(
        options.pop, ("job", "master", "show", "output", "format")
    )
    result_df = jobs[job_name](get_session(master), **options)
    if output:
        result_df.write.format(file_format).option("header", True).save(output)
    else:
        result_df.show(num_rows, truncate=60)
    return EXIT_BAD_DATA if _has_failed(job_name, result_df) else 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="statmart", description="Build, check and query statistical marts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source", required=True, help="folder of raw tables, or catalog:<schema>"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows to print (default: 100)",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new folder instead",
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json", "orc"], default="parquet"
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option per job parameter. Strings are used as is; numbers, lists and selections are parsed as JSON."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        is_string = parameter.annotation in ("str", "str | None")
        default = json.dumps(parameter.default, ensure_ascii=False).replace("%", "%%")
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=str if is_string else json.loads,
            default=argparse.SUPPRESS,
            metavar="TEXT" if is_string else "JSON",
            help=f"{_OPTION_HELP.get(parameter.name, '')} (default: {default})",
        )


def _has_failed(job_name: str, result_df: DataFrame) -> bool:
    return (
        job_name in FAILURE_PREDICATES
        and not result_df.filter(FAILURE_PREDICATES[job_name]).isEmpty()
    )
