"""Write to the landing area. Each write overwrites only the affected date partitions."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.concurrency import map_concurrently
from ledgerloom.functions.dates import utc_date
from ledgerloom.schemas import LANDED_SCHEMAS
from ledgerloom.scratch import NO_SUCCESS_FILE, new_scratch_path
from ledgerloom.sources.landing import LandingArea, table_and_day

# By default, Spark truncates timestamps to milliseconds and writes them in the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def to_json_line(*columns: Column | str) -> Column:
    """Serialize columns as a single JSON line."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)


def land_rows(
    landing: LandingArea, table: str, df: DataFrame, days: Iterable[date] = ()
) -> None:
    """Write a declared table by UTC date. Any of ``days`` with no rows gets an empty file."""
    lines = df.select(
        F.lit(table).alias("table_name"),
        utc_date().alias("block_date"),
        to_json_line(*LANDED_SCHEMAS[table].names).alias("line"),
    )
    land_lines(landing, lines, [table], set(days))


def land_lines(
    landing: LandingArea,
    lines: DataFrame,
    tables: Sequence[str],
    days: Collection[date],
) -> None:
    """Write the lines of all tables in one pass, partitioned by ``table_name`` and ``block_date``.

    Any of ``tables`` with no lines for one of ``days`` gets an empty file. Partitions are staged
    and then moved into place, so readers never see a partially written one.
    """
    spark = landing.spark
    storage = landing.storage
    partition_cols = ["table_name", "block_date"]
    staging_dir = storage.fresh_folder(landing.root, "staged")
    try:
        writer = (
            lines.select(*partition_cols, "line")
            .hint("rebalance", *partition_cols)
            .write
        )
        writer.options(**NO_SUCCESS_FILE).partitionBy(partition_cols).text(staging_dir)
        files: dict[tuple[str, date], list[str]] = {
            (t, day): [] for t in tables for day in days
        }
        for file in storage.data_files(staging_dir):
            files.setdefault(table_and_day(file), []).append(f"{staging_dir}/{file}")
        is_committed = map_concurrently(
            spark,
            files,
            lambda partition: _commit_staged_files(
                landing, *partition, files[partition]
            ),
        )
        pending_files = defaultdict(list)
        for table, day in files.keys() - filter(is_committed.get, files):
            pending_files[table] += files[table, day]
        map_concurrently(
            spark,
            pending_files,
            lambda table: _overwrite_partitions(
                landing, table, staging_dir, pending_files[table]
            ),
        )
    finally:
        storage.discard(staging_dir)


def _commit_staged_files(
    landing: LandingArea, table: str, day: date, files: Sequence[str]
) -> bool:
    """Move a partition's staged files into place, or leave an empty file if there are none.

    Return False if the files cannot be moved because the partition already exists.
    """
    storage = landing.storage
    partition_dir = landing.folder(table, day)
    if files and storage.exists(partition_dir):
        return False
    if files:
        for file in files if table in LANDED_SCHEMAS else []:
            storage.move(file, f"{file.removesuffix('.txt')}.json")
        storage.move(files[0].rpartition("/")[0], partition_dir)
    elif not storage.has_files(partition_dir):
        storage.create(f"{partition_dir}/{table}.json")
    elif storage.size(partition_dir) > 0:
        empty_df = landing.spark.sql("SELECT '' AS line LIMIT 0")
        empty_df.write.options(**NO_SUCCESS_FILE).mode("overwrite").text(partition_dir)
    return True


def _overwrite_partitions(
    landing: LandingArea, table: str, staging_dir: str, files: list[str]
) -> None:
    """Replace existing date partitions of a table using dynamic partition overwrite."""
    reader = landing.spark.read.options(
        basePath=staging_dir, mode="FAILFAST", **LOSSLESS_JSON_OPTIONS
    )
    if table in LANDED_SCHEMAS:
        file_format = "json"
        df = reader.schema(LANDED_SCHEMAS[table]).json(files)
    else:
        file_format, df = "text", reader.text(files)
    writer = df.drop("table_name").write.options(
        **LOSSLESS_JSON_OPTIONS, **NO_SUCCESS_FILE
    )
    writer.option("partitionOverwriteMode", "dynamic")
    writer.save(
        landing.folder(table), file_format, "overwrite", partitionBy="block_date"
    )


def restore_landing_area(landed_lines: DataFrame) -> LandingArea:
    """Recreate the files from a table of landed lines in a new landing area."""
    spark = landed_lines.sparkSession
    landing = LandingArea(spark, new_scratch_path(spark, "landing"))
    partition_cols = ["table_name", "block_date"]
    # JSON treats CR and LF alike, but only LF is a record delimiter in the landing area.
    lines = landed_lines.selectExpr(
        *partition_cols, r"replace(line, '\n', '\r') AS line"
    )
    lines.hint("rebalance", *partition_cols).write.partitionBy(partition_cols).text(
        landing.export_folder
    )
    for name in landing.storage.names(landing.export_folder):
        landing.storage.move(
            landing.folder(name), landing.folder(name.partition("=")[2])
        )
    return landing
