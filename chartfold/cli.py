"""Run any job from the command line: ``python -m chartfold JOB --source FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chartfold.audits import (
    discovery,
    integrity,
    privacy,
    profiles,
    reconciliation,
    sizes,
)
from chartfold.models import notes as note_models
from chartfold.models import segments
from chartfold.models import stays as stay_models
from chartfold.plans import (
    changes,
    exports,
    lookups,
    maintenance,
    migration,
    orders,
    search,
    steps,
    variants,
)
from chartfold.plans.records import SOURCE_TABLES
from chartfold.reports import contacts, diagnoses, intensive_care, patients, stays
from chartfold.session import build_session
from chartfold.sources.files import Source
from chartfold.sources.jdbc import Database
from chartfold.streaming import jobs as streams
from chartfold.streaming.runner import Feeds

Job = Callable[..., DataFrame]

EXIT_REFUSED = 3

_JOB_MODULES = (
    *(
        migration,
        steps,
        orders,
        exports,
        lookups,
        search,
        variants,
        changes,
        maintenance,
        streams,
    ),
    *(discovery, profiles, sizes, integrity, privacy, reconciliation),
    *(patients, stays, intensive_care, contacts, diagnoses),
    *(stay_models, note_models, segments),
)
# Option parsers, keyed by the type of the parameter's default value.
_PARSERS = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    datetime: datetime.fromisoformat,
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take ``spark`` and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job. Return ``EXIT_REFUSED`` if it reports that it did not publish, otherwise 0."""
    args = _build_parser(discover_jobs(modules)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartfold").setLevel(logging.INFO)
    spark = build_session(f"chartfold {args.job}")

    job = discover_jobs(modules)[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "source" in parameters:
        job_kwargs["source"] = _open_source(spark, args)
    if "feeds" in parameters:
        job_kwargs["feeds"] = Feeds(args.feeds, args.files_per_batch, args.every)

    result = job(spark, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
    is_refused = (
        "published" in result.columns and not result.filter("NOT published").isEmpty()
    )
    return EXIT_REFUSED if is_refused else 0


def _is_job(function: Job) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and "spark" in signature.parameters
        and signature.return_annotation is DataFrame
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartfold", description="Run a chartfold job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
        subparser.add_argument("--output", help="new folder for the whole result")
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add command-line options for a job parameter, if it can be parsed from a string."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "source":
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            flag, help="folder with one <table>.parquet per table"
        )
        source_group.add_argument(
            "--csv", help="folder with one subfolder of CSV files per table"
        )
        source_group.add_argument(
            "--jdbc", type=Path, help="JSON file with url, options and slices"
        )
        parser.add_argument(
            "--tables", nargs="+", default=SOURCE_TABLES, help="for --csv, --jdbc"
        )
    elif parameter.name == "feeds":
        parser.add_argument(
            flag, required=True, help="folder with one subfolder per table"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=Feeds.files_per_batch
        )
        parser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )
    elif parameter.name == "target":
        parser.add_argument(
            flag, required=default is parameter.empty, help="folder to publish to"
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {default}"
        )
    elif type(default) in _PARSERS:
        parse_value = _PARSERS[type(default)]
        parser.add_argument(
            flag, type=parse_value, default=default, help=f"default: {default}"
        )


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.csv:
        return migration.csv_source(spark, args.csv, args.tables)
    if args.jdbc:
        database = Database(**json.loads(args.jdbc.read_text()))
        return migration.database_source(spark, database, args.tables)
    return args.source
