"""Run the streaming jobs on a data directory of append-only Parquet tables.

If the directory is a landing area, the ``landing`` job streams the files written by the export.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schemas import operation_table
from ledgerloom.settings import BATCH_BYTES
from ledgerloom.sources.landing import LandingArea
from ledgerloom.sources.tables import (
    read_table,
    list_stored_kinds,
    table_path,
    union_operations,
)
from ledgerloom.streaming import accounts, landing, operations

# Maps each job name to its start function and its inputs, in argument order.
JOBS: dict[str, tuple[Callable[..., StreamingQuery], tuple[str, ...]]] = {
    "balances": (accounts.follow_balances, ("balance_updates", "migrations")),
    "delegates": (accounts.follow_delegates, ("delegation_operations",)),
    "sessions": (accounts.follow_sessions, ("transaction_operations",)),
    "volume": (operations.follow_volume, ("transaction_operations",)),
    "feed": (operations.follow_operations, ("operations",)),
    "completeness": (operations.follow_completeness, ("blocks", "operations")),
    "landing": (landing.follow_landing, ("landed_lines",)),
}


def start_streaming_job(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start one of ``JOBS``. Inputs must be append-only: rewritten data would be counted twice."""
    start_query, input_names = JOBS[job_name]
    return start_query(
        *(_read_input_stream(spark, data_dir, name) for name in input_names),
        folder,
        every
    )


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "operations":
        kinds = list_stored_kinds(spark, data_dir)
        return union_operations(
            {k: _read_input_stream(spark, data_dir, operation_table(k)) for k in kinds}
        )
    read_options = {"maxBytesPerTrigger": str(BATCH_BYTES.of(spark))}
    landing_area = LandingArea(spark, data_dir)
    if name == "landed_lines" and landing_area.storage.exists(
        landing_area.export_folder
    ):
        return landing_area.stream(**read_options)
    static_df = read_table(spark, data_dir, name)
    if name == "migrations":
        return static_df
    reader = spark.readStream.schema(static_df.schema).options(**read_options)
    return reader.parquet(table_path(spark, data_dir, name))
