"""Write-audit-publish: readers only see table versions that passed all checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.checks import run_daily_checks, failures
from ledgerloom.concurrency import map_concurrently
from ledgerloom.errors import LedgerError
from ledgerloom.functions.dates import utc_today
from ledgerloom.operators.frames import create_literal_df
from ledgerloom.schemas import OPERATION_KINDS, operation_table
from ledgerloom.sinks.warehouse import (
    DAY_PARTITION_COLUMNS,
    OPERATIONS_VIEW,
    Warehouse,
    rebalance_by_day,
    build_operations_query,
)
from ledgerloom.sources.tables import (
    read_table,
    read_with_operation_tables,
    union_operations,
    filter_through_day,
)

LIVE_VIEWS = ("blocks", OPERATIONS_VIEW)


@dataclass(frozen=True)
class Release:
    """The data directory of a staged version and the message for each failed check."""

    folder: str
    failures: dict[str, str]


def publish(
    tables: Mapping[str, DataFrame], ds: date, warehouse: Warehouse, keep: int = 2
) -> Release:
    """Stage blocks and operations through ``ds`` as a version and publish it if all checks pass.

    A single metadata record switches all views atomically, both for the catalog and for reports
    that read the directory. The last ``keep`` published versions are retained. One extra slot is
    used for staging, so a failed version can be audited until the next run overwrites it.
    """
    if keep < 1 or any(warehouse.stored(table).exists for table in tables):
        raise LedgerError(
            "publishing needs a folder without loaded tables, and a version to keep"
        )
    retained_versions = warehouse.state.get("published", [])[-keep:]
    slot = min(
        set(range(keep + 1)) - {version["place"] for version in retained_versions}
    )
    version_dir = f"{warehouse.location}/_versions/{slot}"

    def stage_table(table: str) -> DataFrame:
        df = rebalance_by_day(filter_through_day(tables[table], ds))
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{version_dir}/{table}", "overwrite", list(DAY_PARTITION_COLUMNS)
        )
        return df

    staged_tables = map_concurrently(warehouse.spark, tables, stage_table)
    kinds = [kind for kind in OPERATION_KINDS if operation_table(kind) in tables]
    operations = {
        kind: read_table(warehouse.spark, version_dir, operation_table(kind))
        for kind in kinds
    }
    blocks = read_table(warehouse.spark, version_dir, "blocks")
    if not (
        failed_checks := failures(
            run_daily_checks(blocks, union_operations(operations), ds)
        )
    ):
        warehouse.switch(
            views={OPERATIONS_VIEW: build_operations_query(kinds)},
            links={
                table: (f"{version_dir}/{table}", df.schema)
                for table, df in staged_tables.items()
            },
            published=[*retained_versions, {"place": slot, "ds": ds.isoformat()}][
                -keep:
            ],
        )
    return Release(version_dir, failed_checks)


def checked_publish(
    spark: SparkSession, data_dir: str, days: Sequence[date] = ()
) -> DataFrame:
    """Try to publish each day (default: today); return its failed checks and live row counts."""
    tables = read_with_operation_tables(spark, data_dir, "blocks")
    warehouse = Warehouse.temporary(spark)
    results, live_ds = [], None
    for ds in days or [utc_today()]:
        failed_checks = sorted(publish(tables, ds, warehouse).failures)
        live_ds = live_ds if failed_checks else ds
        live_counts = map_concurrently(
            spark, LIVE_VIEWS, lambda view: _count_live_rows(warehouse, view)
        )
        results.append(
            (ds, failed_checks, not failed_checks, live_ds, *live_counts.values())
        )
    return create_literal_df(
        spark,
        results,
        "ds date, failed_checks array<string>, published boolean,"
        " live_ds date, live_blocks bigint, live_operations bigint",
    )


def _count_live_rows(warehouse: Warehouse, view: str) -> int | None:
    return warehouse.table(view).count() if warehouse.exists(view) else None
