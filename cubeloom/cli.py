"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import datetime
import inspect
import sys
import typing
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubeloom.cube import Cube
from cubeloom.jobs import Job, discover_jobs
from cubeloom.plans import questions
from cubeloom.plans.versions.selection import get_default_version
from cubeloom.plans.warehouse.tables import FACT_TABLE, read_warehouse_cube
from cubeloom.session import build_session
from cubeloom.sources.tables import MissingTableError
from cubeloom.sources.warehouse import Warehouse
from cubeloom.streaming.runner import Pace

_MAX_DISPLAY_ROWS = 100
_DATED_OPTIONS = ("as_of", "version", "periode", "first_month", "last_month")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit code."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    try:
        result = _run_job(
            SparkSession.getActiveSession() or build_session(), job, options
        )
    except (ValueError, MissingTableError, AnalysisException) as error:
        print(f"cubeloom: {error}", file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _run_job(spark: SparkSession, job: Job, options: dict) -> DataFrame:
    source = options.pop("source")
    warehouse_schema = options.pop("built", None)
    fact_table = options.pop("facts", FACT_TABLE)
    if warehouse_schema:
        source = Warehouse(spark, warehouse_schema, source)
        if Warehouse not in typing.get_args(job.__annotations__["source"]):
            source = read_warehouse_cube(source, fact_table)
    if _is_question_job(job):
        options |= _default_date_options(Cube.open(spark, source), job, options)
    if "interval" in options:
        options["pace"] = Pace(
            *(options.pop(field.name) for field in dataclasses.fields(Pace))
        )
    return job(spark, source, **options)


def _is_question_job(job: Job) -> bool:
    return job.__module__.startswith(questions.__name__)


def _default_date_options(cube: Cube, job: Job, options: dict) -> dict:
    """Return defaults for omitted date options, based on the current version and its year."""
    missing_options = [name for name in _DATED_OPTIONS if options.get(name, "") is None]
    if not missing_options:
        return {}
    as_of = options.get("as_of") or datetime.date.today().isoformat()
    version = options.get("version") or get_default_version(
        cube, datetime.date.fromisoformat(as_of)
    )
    if version is None:
        raise ValueError(
            f"no Production version is in force on {as_of}; name a version"
        )
    closing_version = (
        cube.closing_versions().filter(col("version_fpm") == version).first()
    )
    month = closing_version.currentmonth if closing_version else as_of[:7]
    year = month[:4]
    period = inspect.signature(job).parameters.get("periode")
    period = f"{month}_YTD" if period and period.default.endswith("_YTD") else year
    defaults = {"as_of": as_of, "version": version, "periode": period}
    defaults |= {"first_month": f"{year}-01", "last_month": f"{year}-12"}
    return {name: defaults[name] for name in missing_options}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cubeloom", description="Planning-cube jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder of extracts")
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        parameters = inspect.signature(job).parameters
        if "pace" in parameters:
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--interval", help='keep polling, for instance every "1 minute"'
            )
            subparser.add_argument(
                "--redelivered-within", help='forget ids after, say, "30 days"'
            )
        else:
            subparser.add_argument(
                "--built",
                metavar="SCHEMA",
                help="the source is the location of this built schema",
            )
            subparser.add_argument(
                "--facts",
                default=FACT_TABLE,
                help="with --built, the tall table to read as the cube",
            )
        for parameter in list(parameters.values())[2:]:
            if _is_question_job(job) and parameter.name in _DATED_OPTIONS:
                subparser.add_argument(
                    _flag_name(parameter), help="default: by today's version"
                )
            else:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a string, numeric, boolean or list parameter; others keep their default."""
    kwargs_by_type = {
        str: {},
        str | None: {},
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        float: {"type": float},
        Sequence[str]: {"nargs": "*"},
    }
    if parameter.annotation not in kwargs_by_type:
        return
    if parameter.default is parameter.empty:
        extra_kwargs = {"required": True}
    else:
        extra_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        _flag_name(parameter), **kwargs_by_type[parameter.annotation], **extra_kwargs
    )


def _flag_name(parameter: inspect.Parameter) -> str:
    return f"--{parameter.name.replace('_', '-')}"
