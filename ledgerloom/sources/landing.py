"""The landing area: JSON-lines files under ``export/{table}/block_date=YYYY-MM-DD/``.

A table has landed on a day once its folder holds a file. An empty file says that the export
finished and found no rows.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.concurrency import map_concurrently
from ledgerloom.operators.frames import create_literal_df
from ledgerloom.sources.tables import read_table
from ledgerloom.storage import Storage

_FILE_PATH_PATTERN = r"(\w+)/block_date=(\d{4}-\d\d-\d\d)/[^/]+$"
_FOLDER_SCHEMA = "table_name string, block_date date"


def table_and_day(file: str) -> tuple[str, date] | None:
    """Parse the table and date from a landed file's path; return None for any other path."""
    match = re.search(_FILE_PATH_PATTERN, file)
    return match and (match[1], date.fromisoformat(match[2]))


class LandingArea:
    """Date-partitioned files under ``root``.

    Each line is read with its ``table_name``, ``block_date`` and ``file``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.export_folder = f"{root}/export"
        self.storage = Storage(spark, root)

    def folder(self, table: str, day: date | None = None) -> str:
        """Return the directory of a table, or of one of its date partitions."""
        table_dir = f"{self.export_folder}/{table}"
        return f"{table_dir}/block_date={day.isoformat()}" if day else table_dir

    def has_landed(self, table: str, day: date) -> bool:
        """Return whether a table's date partition contains a file, even an empty one."""
        return self.storage.has_files(self.folder(table, day))

    def landed_days(self, table: str) -> list[date]:
        """Return the sorted dates for which a table has a file."""
        files = (
            f"{table}/{file}" for file in self.storage.data_files(self.folder(table))
        )
        return sorted({day for _, day in filter(None, map(table_and_day, files))})

    def landed(self) -> dict[str, set[date]]:
        """Return each table's landed dates from a single listing, without opening any files."""
        days_by_table = defaultdict(set)
        files = self.storage.data_files(self.export_folder)
        for table, day in filter(None, map(table_and_day, files)):
            days_by_table[table].add(day)
        return days_by_table

    def landed_folders(self) -> DataFrame:
        """Return ``landed`` as a DataFrame with one row per ``table_name`` and ``block_date``."""
        partitions = [
            (table, day) for table, days in self.landed().items() for day in days
        ]
        return create_literal_df(self.spark, partitions, _FOLDER_SCHEMA)

    def lines(self, table: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table's lines from all partitions, or only those for ``days``."""
        paths = (
            [self.folder(table)]
            if days is None
            else [self.folder(table, d) for d in days]
        )
        return self._read(paths).withColumn("table_name", F.lit(table))

    def all_lines(self, tables: Sequence[str]) -> DataFrame:
        """Read several tables, adding a null line per partition so empty files are represented."""
        markers = self.landed_folders().filter(F.col("table_name").isin(*tables))
        scans = map_concurrently(self.spark, tables, self.lines).values()
        return reduce(DataFrame.unionByName, scans).unionByName(
            markers, allowMissingColumns=True
        )

    def stream(self, **options: str) -> DataFrame:
        """Read the lines of all tables as a stream that ingests each new file once."""
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        lines = reader.text(self.export_folder, lineSep="\n")
        file_path = F.col("_metadata.file_path")
        return lines.select(
            F.col("value").alias("line"),
            F.regexp_extract(file_path, _FILE_PATH_PATTERN, 2)
            .try_cast("date")
            .alias("block_date"),
            file_path.alias("file"),
            F.regexp_extract(file_path, _FILE_PATH_PATTERN, 1).alias("table_name"),
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        path_exists = map_concurrently(self.spark, paths, self.storage.exists)
        if not (existing_paths := list(filter(path_exists.get, paths))):
            return create_literal_df(
                self.spark, [], "line string, block_date date, file string"
            )
        reader = self.spark.read.schema("line string, block_date date")
        reader.option("basePath", existing_paths[0].partition("/block_date=")[0])
        return reader.text(existing_paths, lineSep="\n").selectExpr(
            "*", "_metadata.file_path AS file"
        )


def read_landed_lines(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read landed lines with a ``line_id`` for the given tables, or all tables by default.

    Read the raw files if ``data_dir`` is a landing area, otherwise its ``landed_lines`` table.
    """
    landing = LandingArea(spark, data_dir)
    if landed_tables := landing.storage.names(landing.export_folder):
        lines = landing.all_lines(tables or landed_tables)
        return lines.withColumn("line_id", F.monotonically_increasing_id())
    lines = read_table(spark, data_dir, "landed_lines")
    return lines.filter(F.col("table_name").isin(*tables)) if tables else lines


def read_landed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only ``table_name`` and ``block_date``, with at least one row per landed partition."""
    landing = LandingArea(spark, data_dir)
    if landing.storage.has_files(landing.export_folder):
        return landing.landed_folders()
    return read_table(spark, data_dir, "landed_lines").select(
        "table_name", "block_date"
    )
