"""Command-line interface: ``python -m vereda refresh | run | change | jobs``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from vereda.changes.procedures import PROCEDURES
from vereda.plans.refresh import (
    PHASES,
    Refresh,
    RefreshFailed,
    publish_shared_warehouse,
)
from vereda.registry import PACKAGES, Job, get_all_jobs, get_package_jobs
from vereda.session import build_session
from vereda.sources.parquet import write_parquet
from vereda.sources.services import http_get
from vereda.storage.catalog import SharedTables
from vereda.warehouse.model import Warehouse
from vereda.warehouse.schema import AUDITED_TABLES
from vereda.warehouse.sharing import LAYOUTS

log = logging.getLogger(__name__)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_job_argument(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` job argument, decoding the value as JSON and falling back to a string."""
    name, value = _parse_setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or output folder of a refresh",
    )
    spark_parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    spark_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="vereda", description="Migration data, from deliveries to reports."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[spark_parser], help="run the phases of a full refresh"
    )
    refresh_parser.add_argument(
        "--out", required=True, help="folder in which the phases publish"
    )
    phase_group = refresh_parser.add_mutually_exclusive_group()
    phase_group.add_argument("--only", choices=PHASES, help="run this phase alone")
    phase_group.add_argument(
        "--from", dest="start", choices=PHASES, help="begin at this phase"
    )
    refresh_parser.add_argument(
        "--skip-documents",
        action="store_true",
        help="make no JSON copy of the warehouse",
    )
    refresh_parser.add_argument(
        "--skip-feed-check",
        action="store_true",
        help="do not look for absent feeds first",
    )
    refresh_parser.add_argument(
        "--landing",
        help="read CSV files from this folder, which has a subfolder per feed",
    )
    refresh_parser.add_argument(
        "--live",
        action="store_true",
        help="ask the web services instead of reading recordings",
    )
    refresh_parser.add_argument(
        "--share",
        metavar="NAME",
        help="also share the warehouse and its views under this name",
    )
    refresh_parser.set_defaults(command=_run_refresh_command)

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one job and show or save its result"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--set",
        type=_parse_job_argument,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job argument",
    )
    run_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print otherwise"
    )
    run_parser.set_defaults(command=_run)

    change_parser = subparsers.add_parser(
        "change",
        parents=[spark_parser],
        help="change rows of a loaded or a shared warehouse",
    )
    change_parser.add_argument("action", choices=PROCEDURES)
    change_parser.add_argument("table", choices=AUDITED_TABLES, metavar="TABLE")
    change_parser.add_argument(
        "batch", help="Parquet table with a call_id, and the key or the columns to set"
    )
    change_parser.add_argument(
        "--share",
        metavar="NAME",
        help="also bring the copy shared under this name up to date",
    )
    change_parser.set_defaults(command=_run_change_command)

    subparsers.add_parser(
        "jobs", help="list the jobs and their arguments"
    ).set_defaults(command=_list_jobs)
    return parser


def _run_refresh_command(options: argparse.Namespace) -> int:
    spark = build_session(options.master, dict(options.conf))
    transport = http_get if options.live else None
    refresh = Refresh(
        spark,
        options.data,
        options.out,
        options.landing,
        transport,
        shared_name=options.share,
    )
    exit_code = 0
    try:
        outcomes = refresh.run(
            options.only,
            options.start,
            options.skip_documents,
            not options.skip_feed_check,
        )
    except RefreshFailed as exc:
        log.error("%s", exc, exc_info=exc.__cause__)
        outcomes, exit_code = exc.outcomes, 1
    for phase, ok, seconds in outcomes:
        print(f"{phase:<10} {'ok' if ok else 'FAILED':<7} {seconds:8.1f} s")
    return exit_code


def _run(options: argparse.Namespace) -> int:
    job = get_all_jobs()[options.job]
    job_kwargs = dict(options.set)
    if unknown_args := sorted(set(job_kwargs) - set(_get_optional_arguments(job))):
        log.error(
            "%s takes no %s; see 'vereda jobs'", options.job, ", ".join(unknown_args)
        )
        return 2
    result_df = job(
        build_session(options.master, dict(options.conf)), options.data, **job_kwargs
    )
    if options.save:
        print(f"{write_parquet(result_df, options.save)} rows saved to {options.save}")
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _run_change_command(options: argparse.Namespace) -> int:
    spark = build_session(options.master, dict(options.conf))
    shared_tables = SharedTables.at(spark, options.data)
    warehouse = (
        Warehouse.of_shared(shared_tables)
        if shared_tables
        else Warehouse.published(spark, options.data)
    )
    if warehouse is None:
        log.error("no refresh has loaded a warehouse under %s", options.data)
        return 1
    if shared_tables and options.share:
        raise ValueError(
            f"{options.data} is itself a shared copy; --share needs the output folder of a refresh"
        )
    updated_warehouse, outcomes_df = PROCEDURES[options.action](
        warehouse, options.table, spark.read.parquet(options.batch)
    )
    if shared_tables:
        shared_tables.publish(
            {name: updated_warehouse[name] for name in (options.table, "audit")},
            LAYOUTS,
        )
    else:
        updated_warehouse.save(options.data, [options.table, "audit"])
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show(truncate=False)
    if options.share:
        publish_shared_warehouse(spark, options.data, options.share)
    return 0


def _get_optional_arguments(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _list_jobs(_: argparse.Namespace) -> int:
    for package in PACKAGES:
        print(f"{package}:")
        for name, job in get_package_jobs(package).items():
            print(
                f"  {name}({', '.join(_get_optional_arguments(job))})\n      {inspect.getdoc(job).splitlines()[0]}"
            )
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vereda").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (AnalysisException, ValueError) as exc:
        log.error("%s", exc)
        return 1
