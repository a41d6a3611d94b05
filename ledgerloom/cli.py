"""Export, load, verify and analyse a blockchain ledger.

Every command exits with status 0 on success and 1 on failure, so that any scheduler can run, retry
and alert on it.
"""

import argparse
import csv
import inspect
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path, PurePosixPath
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.checks import VerificationError, enforce_checks, verify_load
from ledgerloom.audits.landing import landing_manifest
from ledgerloom.catalog import QUERIES
from ledgerloom.errors import LedgerError
from ledgerloom.functions.dates import day_range
from ledgerloom.plans.compaction import TARGET_BYTES, compact
from ledgerloom.plans.current_balances import (
    merge_days,
    merge_undated,
    open_balances_table,
)
from ledgerloom.plans.export import backfill, export
from ledgerloom.plans.incremental import load_folders, load_incremental
from ledgerloom.plans.load import load_day, load_leniently, rebuild
from ledgerloom.plans.outcomes import LoadReport
from ledgerloom.plans.publish import publish
from ledgerloom.plans.repair import repair
from ledgerloom.plans.seed import seed
from ledgerloom.plans.upgrade import add_columns, backfill_columns
from ledgerloom.plans.upkeep import deduplicate
from ledgerloom.schemas import LANDED_TABLES, parse_schema
from ledgerloom.session import create_cluster_session, create_local_session
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.landing import LandingArea, read_landed_lines
from ledgerloom.sources.migrations import read_page_files
from ledgerloom.sources.tables import read_with_operation_tables
from ledgerloom.streaming.live import JOBS, start_streaming_job

Arguments = argparse.Namespace

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "--node-blocks": {
        "required": True,
        "help": "Parquet files with a node's nested blocks",
    },
    "--landing": {"required": True, "help": "root of the landing area"},
    "--warehouse": {"required": True, "help": "folder that holds the tables"},
    "--namespace": {
        "help": "a namespace of the metastore in which to register the tables"
    },
    "--data": {"required": True, "help": "folder with the tables to read"},
    "--pages": {
        "required": True,
        "help": "downloaded files, each one JSON array of records",
    },
    "--start": {"required": True, **_DATE_OPTION},
    "--end": {"required": True, **_DATE_OPTION},
    "--ds": {"required": True, "help": "the day that the run is for", **_DATE_OPTION},
    "--folders": {
        "required": True,
        "nargs": "+",
        "help": "the landed days to load",
        **_DATE_OPTION,
    },
    "--table": {"required": True, "choices": LANDED_TABLES, "metavar": "TABLE"},
    "--wait-minutes": {
        "type": float,
        "default": 60,
        "help": "how long to wait for files",
    },
    "job": {"choices": JOBS},
    "--state": {
        "required": True,
        "help": "folder for the job's progress and its tables",
    },
    "--every": {
        "help": "interval such as '1 minute'; without it the job catches up and stops"
    },
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "see the command 'list'"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "--output": {
        "dest": "warehouse",
        "help": "save the result as a new table in this folder",
    },
    "--rows": {"type": int, "help": "print only so many rows; by default all"},
    "--keep": {"type": int, "default": 2, "help": "how many published versions stay"},
    "--target-mib": {
        "type": float,
        "default": TARGET_BYTES >> 20,
        "help": "size of a file",
    },
    "--columns": {
        "required": True,
        "type": Path,
        "help": "JSON file that declares the columns",
    },
    "text": {"metavar": "SQL", "help": "a query that names tables and views plainly"},
    "--into": {
        "metavar": "TABLE",
        "help": "save the result as a table that holds no rows yet",
    },
}
_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[date]: lambda days: [date.fromisoformat(day) for day in days.split(",")],
    int: int,
    float: float,
    str: str,
}


class CommandError(LedgerError):
    """Raised when a command fails or only partially completes."""


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    default_namespace = re.sub(r"\W", "_", PurePosixPath(args.warehouse).name)
    return Warehouse(spark, args.namespace or default_namespace, args.warehouse)


def _print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print a DataFrame as TSV, fetching one partition at a time."""
    string_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    string_df = string_df.selectExpr(*(f"string({name})" for name in string_df.columns))
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(
        (string_df if limit is None else string_df.limit(limit)).toLocalIterator()
    )


def _finalize_run(spark: SparkSession, report: LoadReport) -> None:
    _print_rows(report.to_frame(spark))
    if not report.succeeded:
        raise CommandError("not all tasks are done")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a node's blocks for a date range to the landing area."""
    export(spark.read.parquet(args.node_blocks), args.start, args.end, args.landing)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Export every day that is missing or incomplete in the landing area."""
    node_blocks = spark.read.parquet(args.node_blocks)
    exported_days = backfill(
        node_blocks, day_range(node_blocks), LandingArea(spark, args.landing)
    )
    print(f"exported {len(exported_days)} days")


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the landed files with the node and re-export corrupt days."""
    node_blocks = spark.read.parquet(args.node_blocks)
    findings = repair(
        node_blocks, day_range(node_blocks), LandingArea(spark, args.landing)
    )
    _print_rows(findings.filter("day_repaired").orderBy("block_date", "table_name"))


def _seed(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the migrations table from downloaded pages."""
    seed(
        read_page_files(spark, args.pages),
        f"{args.landing}/seed",
        _get_warehouse(spark, args),
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Wait for a day's files, reload all tables, refresh the operations view and verify."""
    timeout = timedelta(minutes=args.wait_minutes)
    landing = LandingArea(spark, args.landing)
    _finalize_run(
        spark, load_day(landing, _get_warehouse(spark, args), args.ds, timeout)
    )


def _load_new(spark: SparkSession, args: Arguments) -> None:
    """Wait for a day's files, incrementally load new partitions with deduplication, and verify."""
    timeout = timedelta(minutes=args.wait_minutes)
    landing = LandingArea(spark, args.landing)
    _finalize_run(
        spark, load_incremental(landing, _get_warehouse(spark, args), args.ds, timeout)
    )


def _load_folders(spark: SparkSession, args: Arguments) -> None:
    """Load selected landing partitions of one table, replacing rows previously loaded from them."""
    lines = LandingArea(spark, args.landing).lines(args.table, args.folders)
    load_folders(lines, args.table, args.folders, _get_warehouse(spark, args))


def _load_lenient(spark: SparkSession, args: Arguments) -> None:
    """Reload one table from its valid lines and quarantine the invalid ones."""
    lines = read_landed_lines(spark, args.landing, args.table)
    load_leniently(lines, args.table, _get_warehouse(spark, args))


def _upgrade(spark: SparkSession, args: Arguments) -> None:
    """Add declared columns to a loaded table and backfill them from the landed lines."""
    warehouse = _get_warehouse(spark, args)
    add_columns(
        args.table, parse_schema(json.loads(args.columns.read_text("utf-8"))), warehouse
    )
    backfill_columns(
        LandingArea(spark, args.landing).lines(args.table), args.table, warehouse
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the date partitions of one table that contain many small files."""
    compacted_days = compact(
        _get_warehouse(spark, args).stored(args.table), int(args.target_mib * (1 << 20))
    )
    print(f"rewrote {len(compacted_days)} days")


def _manifest(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the manifest table of landed files."""
    landing_manifest(spark, args.landing, args.start, _get_warehouse(spark, args))


def _merge_balances(spark: SparkSession, args: Arguments) -> None:
    """Merge the entries for a date range into the stored table of current balances."""
    balances = open_balances_table(spark, args.state)
    merge_undated(balances, args.data)
    merge_days(balances, args.data, args.start, args.end)


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Run the three data quality checks on the loaded tables."""
    verify_load(spark, args.data, args.ds, enforcing=True)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Export, load and verify the full history."""
    node_blocks = spark.read.parquet(args.node_blocks)
    enforce_checks(
        rebuild(
            node_blocks, LandingArea(spark, args.landing), _get_warehouse(spark, args)
        )
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write a version of blocks and operations, and switch the views to it if its checks pass."""
    tables = read_with_operation_tables(spark, args.data, "blocks")
    if failures := publish(
        tables, args.ds, _get_warehouse(spark, args), args.keep
    ).failures:
        raise VerificationError(failures)


def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the loaded tables, in place or into another warehouse."""
    warehouse = _get_warehouse(spark, args)
    # When running in place, read through the warehouse to preserve columns added by a load.
    stored_tables = {
        name: warehouse.stored(name)
        for name in LANDED_TABLES
        if warehouse.lies_at(args.data)
    }
    tables = {
        name: table.read() for name, table in stored_tables.items() if table.exists
    }
    tables = tables or read_with_operation_tables(
        spark, args.data, "blocks", "balance_updates"
    )
    counts = deduplicate(tables, warehouse).filter("rows_removed > 0")
    _print_rows(counts.orderBy("table_name", "block_date"))


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that processes new files as they are added to the tables."""
    start_streaming_job(
        spark, args.job, args.data, args.state, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query. Its date range ends today by default."""
    query = QUERIES[args.query]
    result = query(spark, args.data, **parse_query_parameters(query, args.set))
    if args.warehouse:
        _get_warehouse(spark, args).save_new(args.query, result)
    else:
        _print_rows(result, args.rows)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run an ad hoc SQL query against a warehouse's tables and views."""
    warehouse = _get_warehouse(spark, args)
    try:
        result = warehouse.sql(args.text)
    except AnalysisException as error:
        raise CommandError(error.getMessage()) from error
    if args.into:
        warehouse.save_new(args.into, result)
    else:
        _print_rows(result, args.rows)


def parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments using the query's type annotations."""
    _spark, _data_dir, *params = inspect.signature(query).parameters.values()
    parsers = {
        p.name: _PARAMETER_PARSERS[p.annotation]
        for p in params
        if p.annotation in _PARAMETER_PARSERS
    }
    kwargs = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise CommandError(
                f"{query.__name__} takes {sorted(parsers)}, not {name!r}"
            )
        try:
            kwargs[name] = parsers[name](value)
        except ValueError as error:
            raise CommandError(f"{name}: {error}") from error
    return kwargs


_WAREHOUSE_OPTIONS = ("--warehouse", "--namespace")
_COMMANDS = {
    "export": (_export, "--node-blocks", "--start", "--end", "--landing"),
    "backfill": (_backfill, "--node-blocks", "--landing"),
    "repair": (_repair, "--node-blocks", "--landing"),
    "seed": (_seed, "--pages", "--landing", *_WAREHOUSE_OPTIONS),
    "load": (_load, "--landing", "--ds", "--wait-minutes", *_WAREHOUSE_OPTIONS),
    "load-new": (_load_new, "--landing", "--ds", "--wait-minutes", *_WAREHOUSE_OPTIONS),
    "load-folders": (
        _load_folders,
        "--landing",
        "--table",
        "--folders",
        *_WAREHOUSE_OPTIONS,
    ),
    "load-lenient": (_load_lenient, "--landing", "--table", *_WAREHOUSE_OPTIONS),
    "upgrade": (_upgrade, "--landing", "--table", "--columns", *_WAREHOUSE_OPTIONS),
    "compact": (_compact, "--table", "--target-mib", *_WAREHOUSE_OPTIONS),
    "manifest": (_manifest, "--landing", "--start", *_WAREHOUSE_OPTIONS),
    "merge-balances": (_merge_balances, "--data", "--state", "--start", "--end"),
    "verify": (_verify, "--data", "--ds"),
    "rebuild": (_rebuild, "--node-blocks", "--landing", *_WAREHOUSE_OPTIONS),
    "publish": (_publish, "--data", "--ds", "--keep", *_WAREHOUSE_OPTIONS),
    "deduplicate": (_deduplicate, "--data", *_WAREHOUSE_OPTIONS),
    "follow": (_follow, "job", "--data", "--state", "--every"),
    "query": (_query, "query", "--data", "--set", "--rows", "--output", "--namespace"),
    "sql": (_sql, "text", "--rows", "--into", *_WAREHOUSE_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of on a cluster"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or (
        create_local_session(args.cores) if args.cores else create_cluster_session()
    )
    try:
        args.run(spark, args)
    except LedgerError as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    finally:
        if getattr(args, "namespace", None) and args.warehouse:
            _get_warehouse(spark, args).register()
    return 0
