"""Command-line interface: ``python -m afterbell JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, and its function's optional parameters become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from afterbell.models import range_forecast, risk_clusters, sector_inference
from afterbell.plans import (
    archive_runs,
    backfill,
    calendars,
    companies,
    daily,
    indices,
    ingest,
    landing,
    market,
    quality,
    sectors,
    sketches,
    stocks,
    trends,
)
from afterbell.session import get_session
from afterbell.sinks.store import TableStore, Write
from afterbell.streaming import boards, tables

_JOB_MODULES = (
    backfill,
    daily,
    archive_runs,
    landing,
    ingest,
    market,
    indices,
    sectors,
    stocks,
    trends,
    companies,
    calendars,
    quality,
    sketches,
    boards,
    tables,
    range_forecast,
    risk_clusters,
    sector_inference,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions of ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job, show the first rows of its result and print its table locations."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    export_dir = options.pop("export")
    spark = get_session()
    result_df = jobs[job_name](spark, **options)
    if export_dir:
        store = TableStore(spark, export_dir)
        store.publish(Write(job_name, result_df, file_format="csv"))
        result_df = store.read(job_name)
    result_df.show(num_rows, truncate=False)
    for root in filter(None, (options.get("state"), options.get("output"), export_dir)):
        store = TableStore(spark, root)
        for table in store.tables:
            print(f"{table}:", *store.folders(table), sep="\n  ")


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "afterbell", description="End-of-day equity market analytics"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--export", help="store in which to publish the result as CSV"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )
