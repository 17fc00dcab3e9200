"""The command line: ``python -m sellerlake <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.file_names import parse_period
from sellerlake.jobs import BATCH_JOBS, STREAM_JOBS
from sellerlake.plans.backfill import Backfill, order_table_summary
from sellerlake.plans.ingest import COMPLETED_STATUSES, ingest_exports
from sellerlake.plans.monthly import MONTHLY_TABLES, monthly_load_run
from sellerlake.plans.new_files import FILE_TABLES, load_new_files
from sellerlake.reports.verdicts import MAX_BAD_ROWS
from sellerlake.session import build_session
from sellerlake.sinks import compaction
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.staged.catalog_file import publish_catalog
from sellerlake.storage import checkpoint

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sellerlake").setLevel(logging.INFO)
    return arguments.command(arguments)


def ingest(arguments: Arguments) -> int:
    """Add a folder of Excel, CSV and JSON files to the landing zone."""
    outcomes = ingest_exports(
        build_session(), arguments.exports, arguments.landing, arguments.periods
    )
    _show(outcomes.groupBy("status").count())
    _show(
        outcomes.select(
            F.explode("undeclared_columns").alias("undeclared_column")
        ).distinct()
    )
    return _report_problems(outcomes.filter(~F.col("status").isin(*COMPLETED_STATUSES)))


def catalog(arguments: Arguments) -> int:
    """Publish the table catalog for staged JSON uploads from a YAML file."""
    _show(
        publish_catalog(build_session(), arguments.file, arguments.landing).drop(
            "column_specs"
        )
    )
    return 0


def monthly(arguments: Arguments) -> int:
    """Transform, stage and load the monthly tables."""
    outcomes = checkpoint(
        monthly_load_run(
            build_session(),
            arguments.landing,
            arguments.warehouse,
            tables=arguments.tables,
            periods=arguments.periods,
            staging_dir=arguments.staging,
            replace=arguments.replace,
            max_bad_rows=arguments.max_bad_rows,
        )
    )
    totals = outcomes.groupBy("table_name", "status").agg(
        F.count("period").alias("periods"), F.sum("rows_loaded").alias("rows")
    )
    _show(totals.orderBy("table_name", "status"))
    return _report_problems(outcomes.filter(F.col("status") == "failed"))


def weekly(arguments: Arguments) -> int:
    """Load the video reports and shipment files that no earlier run has taken."""
    spark = build_session()
    landing = Landing(spark, arguments.landing, arguments.periods)
    warehouse = Warehouse(spark, arguments.warehouse)
    _show(load_new_files(landing, warehouse, arguments.tables, arguments.files))
    return 0


def backfill(arguments: Arguments) -> int:
    """Load the order tables' months that are not finished yet."""
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    Backfill(Landing(spark, arguments.landing), warehouse).run(arguments.max_periods)
    _show(order_table_summary(warehouse).orderBy(F.desc("period"), "table_name"))
    return 0


def run(arguments: Arguments) -> int:
    """Run any job of the list, and show or save its result."""
    job = BATCH_JOBS[arguments.job]
    signature = inspect.signature(job)
    options = {
        name: value
        for name in ("periods", "replace")
        if (value := getattr(arguments, name))
    }
    if "warehouse_dir" in signature.parameters:
        options["warehouse_dir"] = arguments.warehouse
    try:
        signature.bind_partial(**options)
    except TypeError as error:
        raise SystemExit(f"{arguments.job} {error}") from error
    result = job(build_session(), arguments.landing, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result)
    return 0


def stream(arguments: Arguments) -> int:
    """Continue a streaming job from its saved progress."""
    spark = build_session()
    landing = Landing(spark, arguments.landing)
    warehouse = Warehouse(spark, arguments.warehouse)
    STREAM_JOBS[arguments.job](landing).start(
        landing, warehouse, arguments.every
    ).awaitTermination()
    return 0


def compact(arguments: Arguments) -> int:
    """Merge the small files of tables that are kept by month."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    merged = compaction.compact(
        warehouse, arguments.tables, arguments.periods, arguments.target_mb * 1024**2
    )
    for table, periods in merged.items():
        print(
            f"{table}: {len(periods)} months merged into {sum(periods.values())} files"
        )
    return 0


def jobs(arguments: Arguments) -> int:
    """List the jobs that ``run`` takes."""
    for name, job in BATCH_JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=80)


def _report_problems(problems: DataFrame) -> int:
    """Show any problems, and give the exit status that tells a scheduler about them."""
    if problems.isEmpty():
        return 0
    _show(problems)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sellerlake")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Arguments], int], *folders: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(
                f"--{folder}", required=True, metavar="URI", help=f"{folder} folder"
            )
        return sub

    months = {
        "nargs": "+",
        "type": parse_period,
        "metavar": "Sep2024",
        "help": "default: all",
    }
    add(jobs)

    sub = add(ingest, "exports", "landing")
    sub.add_argument("--periods", **months)

    add(catalog, "landing").add_argument("file")

    sub = add(monthly, "landing", "warehouse")
    sub.add_argument("--periods", **months)
    sub.add_argument(
        "--tables",
        nargs="+",
        choices=MONTHLY_TABLES,
        default=MONTHLY_TABLES,
        metavar="TABLE",
    )
    sub.add_argument("--staging", metavar="URI", help="default: inside the warehouse")
    sub.add_argument(
        "--replace", action="store_true", help="replace the months instead of appending"
    )
    sub.add_argument(
        "--max-bad-rows",
        type=int,
        default=MAX_BAD_ROWS,
        help="per file; default: %(default)s",
    )

    sub = add(weekly, "landing", "warehouse")
    sub.add_argument("--periods", **months)
    sub.add_argument(
        "--tables", nargs="+", choices=FILE_TABLES, default=FILE_TABLES, metavar="TABLE"
    )
    sub.add_argument("--files", nargs="+", metavar="NAME", help="default: all")

    sub = add(backfill, "landing", "warehouse")
    sub.add_argument("--max-periods", type=int, help="stop after this many months")

    sub = add(compact, "warehouse")
    sub.add_argument("--tables", nargs="+", required=True, metavar="TABLE")
    sub.add_argument("--periods", **months)
    sub.add_argument(
        "--target-mb",
        type=int,
        default=compaction.TARGET_BYTES // 1024**2,
        help="default: %(default)s",
    )

    sub = add(run, "landing")
    sub.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    sub.add_argument(
        "--warehouse", metavar="URI", help="default: a new one in the shared folder"
    )
    sub.add_argument("--periods", **months)
    sub.add_argument(
        "--replace",
        action="store_true",
        help="for loads: replace the months instead of appending",
    )
    sub.add_argument(
        "--output", metavar="URI", help="a new Parquet folder for the result"
    )

    sub = add(stream, "landing", "warehouse")
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--every", help='keep polling, e.g. "5 minutes"; default: catch up and stop'
    )
    return parser
