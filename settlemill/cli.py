"""Command-line interface: load a landing folder in batch or streaming mode, stage files, or run a job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.sql import timestamp_literal, is_in
from settlemill.plans.loading.landing import restore_month
from settlemill.plans.loading.outcomes import ATTENTION_STATUSES, read_latest_outcomes
from settlemill.plans.loading.run import load_landing_folder
from settlemill.plans.loading.staged import stage_files
from settlemill.registry import discover_jobs
from settlemill.settings import get_small_file_settings, create_session, overridden
from settlemill.sinks.catalogue import publish
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import NoFeedFilesError
from settlemill.storage import scratch_scope
from settlemill.streaming.feed_ingest import watch_landing_folder

# Exit code for a load that completed but found either no feed files or a file that needs attention.
EXIT_NEEDS_ATTENTION = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("settlemill").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(format_job_list(discover_jobs()))
        return 0
    try:
        return (
            arguments.run(
                spark or create_session(f"settlemill {arguments.command}"), arguments
            )
            or 0
        )
    except NoFeedFilesError as error:
        print(error, file=sys.stderr)
        return EXIT_NEEDS_ATTENTION


def add_job_arguments(
    parser: argparse.ArgumentParser, offered: Mapping[str, Callable]
) -> None:
    """Add arguments to select and configure a job from ``offered``. Run it with ``arguments.run(spark, arguments)``."""
    parser.add_argument("name", choices=sorted(offered), metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="the job's parameters, such as output=PATH",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.set_defaults(run=partial(_job, offered))


def format_job_list(offered: Mapping[str, Callable]) -> str:
    """Format one line per job with its name and docstring summary."""
    return "\n".join(
        f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(offered.items())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="settlemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "landing", help="the folder that holds feed/ and control/"
    )
    landing_parser.add_argument(
        "--encoding", default="UTF-8", choices=["UTF-8", "ISO-8859-1"]
    )
    landing_parser.add_argument(
        "--database",
        help="keep the eleven targets current in this database of the catalogue",
    )

    load_parser = subparsers.add_parser(
        "load",
        parents=[landing_parser],
        help="load, reconcile and log the landed files",
    )
    output_group = load_parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument("output", nargs="?", help="the root of the warehouse")
    output_group.add_argument(
        "--trial-lines",
        type=int,
        metavar="N",
        help="try the first N lines of each file; keep nothing",
    )
    load_parser.add_argument(
        "--reload",
        action="store_true",
        help="also load the files that are logged as done",
    )
    load_parser.add_argument(
        "--audit-steps",
        action="store_true",
        help="also audit every step for every file",
    )
    load_parser.set_defaults(run=_load)

    watch_parser = subparsers.add_parser(
        "watch",
        parents=[landing_parser],
        help="load and reconcile files as they arrive",
    )
    watch_parser.add_argument("output", help="the root of the warehouse")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    watch_parser.add_argument("--files-per-increment", type=int, metavar="N")
    watch_parser.set_defaults(run=_watch)

    stage_parser = subparsers.add_parser(
        "stage", help="overwrite a catalogue table with pipe-delimited files"
    )
    for name in ("path", "database", "table"):
        stage_parser.add_argument(name)
    stage_parser.add_argument("--location", help="the folder for the table's files")
    stage_parser.set_defaults(run=_stage)

    publish_parser = subparsers.add_parser(
        "publish", help="make a warehouse's tables known to the catalogue, for SQL"
    )
    publish_parser.add_argument("output", help="the root of the warehouse")
    publish_parser.add_argument(
        "name", help="the databases will be lt_NAME for staging and te_NAME for history"
    )
    publish_parser.set_defaults(run=_publish)

    restore_parser = subparsers.add_parser(
        "restore", help="put a month's archived files back into a landing folder"
    )
    restore_parser.add_argument("output", help="the root of the warehouse")
    restore_parser.add_argument("month", help="the transfer month, as yyyy-MM")
    restore_parser.add_argument("landing")
    restore_parser.set_defaults(run=_restore)

    add_job_arguments(
        subparsers.add_parser(
            "job", help="run a job on a folder of Parquet tables, or on a warehouse"
        ),
        discover_jobs(),
    )
    subparsers.add_parser("list", help="list the jobs")
    return parser


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    option_names = (
        "landing",
        "output",
        "encoding",
        "reload",
        "trial_lines",
        "database",
        "audit_steps",
    )
    statuses = _report_outcomes(
        load_landing_folder(
            spark, **{name: getattr(arguments, name) for name in option_names}
        )
    )
    return (
        EXIT_NEEDS_ATTENTION
        if statuses <= {"ignored"} or statuses & {*ATTENTION_STATUSES}
        else 0
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.output)
    options = {
        name: getattr(arguments, name)
        for name in ("every", "encoding", "files_per_increment", "database")
    }
    with overridden(spark, get_small_file_settings(spark)):
        watch_landing_folder(arguments.landing, warehouse, **options).awaitTermination()
    statuses = _report_outcomes(
        read_latest_outcomes(warehouse).filter(
            f"processed_at >= {timestamp_literal(warehouse.run_time)}"
        )
    )
    return EXIT_NEEDS_ATTENTION if statuses & {*ATTENTION_STATUSES} else 0


def _report_outcomes(outcomes_df: DataFrame) -> set[str]:
    """Print file counts by status and any files that need attention, then return the distinct statuses."""
    status_counts = dict(outcomes_df.groupBy("status").count().collect())
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
        or "no files"
    )
    if status_counts.keys() & ATTENTION_STATUSES:
        outcomes_df.filter(is_in("status", ATTENTION_STATUSES)).orderBy(
            "file_name"
        ).show(truncate=False)
    return set(status_counts)


def _stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    staged_df = stage_files(
        spark,
        arguments.path,
        arguments.database,
        arguments.table,
        location=arguments.location,
    )
    print(f"{staged_df.count()} rows in {arguments.database}.{arguments.table}")


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(*publish(Warehouse(spark, arguments.output), arguments.name), sep="\n")


def _restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    restore_month(
        Warehouse(spark, arguments.output), arguments.month, arguments.landing
    )


def _job(
    offered: Mapping[str, Callable], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    job = offered[arguments.name]
    with scratch_scope():
        result_df = job(
            spark, arguments.data_dir, **_parse_job_options(job, arguments.options)
        )
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show()


def _parse_job_options(job: Callable, options: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` options using the types of the job's defaults. Only strings and numbers are supported."""
    option_types = {
        name: str if parameter.default is None else type(parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if isinstance(parameter.default, str | int | float | None)
    }
    job_kwargs = {}
    for option in options:
        name, _, value = option.partition("=")
        if name not in option_types:
            raise SystemExit(
                f"{job.__name__} has no option {name}; it takes: {', '.join(option_types) or 'none'}"
            )
        job_kwargs[name] = option_types[name](value)
    return job_kwargs
