"""A Parquet table that failed or retried writes cannot corrupt.

The data is stored in a plain, optionally partitioned Parquet directory referenced by a journal.
Every change is staged first and then committed in a single journal record, together with the
job's metadata (``notes``).
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.concurrency import map_concurrently
from ledgerloom.errors import LedgerError
from ledgerloom.journal import Journal
from ledgerloom.scratch import NO_SUCCESS_FILE
from ledgerloom.storage import Storage

_SLOTS = ("_data/a", "_data/b")
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class StoredTable:
    """The table in ``folder``, as of instantiation. Only one writer at a time is supported.

    Full overwrites alternate between two directories, so the previous version stays available to
    in-flight readers. A Parquet directory without a journal is also a valid table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder
        self._storage = Storage(spark, folder)
        self._journal = Journal(self._storage, folder)

    @property
    def version(self) -> int:
        """The table version, which increases with every commit; 0 without a journal."""
        return self._journal.length

    @property
    def exists(self) -> bool:
        """Whether a write has ever completed."""
        return bool(self.version) or self._storage.has_files(self._folder)

    @property
    def live_folder(self) -> str:
        """The current version's data directory, readable by any Parquet reader."""
        slot = self._journal.state.get("slot")
        return f"{self._folder}/{slot}" if slot else self._folder

    @property
    def schema(self) -> StructType:
        """The table schema, with partition columns last."""
        if self.version:
            return StructType.fromJson(self._journal.state["schema"])
        return self.spark.read.parquet(self._folder).schema

    @property
    def partition_by(self) -> list[str]:
        """The partition column names."""
        if self.version:
            return self._journal.state["partition_by"]
        columns, folder = [], self._folder
        while "=" in (name := next(iter(self._storage.names(folder)), "")):
            columns.append(name.partition("=")[0])
            folder = f"{folder}/{name}"
        return columns

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed by the jobs that wrote the table."""
        return self._journal.state.get("notes", {})

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(self.schema).parquet(self.live_folder)

    def partitions(self) -> set[str]:
        """Return the paths of partitions that contain files, such as ``block_date=2020-01-31``."""
        return self._partitions(self.live_folder)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> None:
        """Atomically overwrite the data, schema and metadata. ``rows`` may read from this table."""
        self.finish()
        slot = _SLOTS[self._journal.state.get("slot") == _SLOTS[0]]
        rows = rows.select(
            *(rows[c] for c in rows.columns if c not in partition_by), *partition_by
        )
        _write_parquet(rows, f"{self._folder}/{slot}", partition_by, "static")
        schema = rows.schema.toNullable().jsonValue()
        self._journal.commit(
            slot=slot, schema=schema, partition_by=list(partition_by), notes=notes
        )

    def update(
        self, rows: DataFrame, cleared: Iterable[str] = (), **notes: Any
    ) -> None:
        """Overwrite only the partitions present in ``rows`` or listed in ``cleared``.

        ``rows`` may read from this table. Readers see the partitions change one at a time.
        """
        self._stage(rows, notes, append=False, cleared=set(cleared))

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows as new files without rewriting existing ones."""
        self._stage(rows, notes, append=True, cleared=set())

    def redeclare(self, schema: StructType, **notes: Any) -> None:
        """Update only the schema and metadata. Columns missing from a file are read as null."""
        self._journal.commit(
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            notes=self.notes | notes,
        )

    def finish(self) -> None:
        """Publish the staged files of a committed change, resuming any interrupted attempt."""
        if not (pending := self._journal.state.get("pending")):
            return
        staging_dir = f"{self._folder}/{pending['staged']}"
        live_dir = self.live_folder
        storage = self._storage
        if not storage.exists(staging_dir):
            raise LedgerError(f"{staging_dir} holds a committed change and is gone")

        def move_if_new(path: str) -> bool:
            if is_new := not storage.exists(f"{live_dir}/{path}"):
                storage.move(f"{staging_dir}/{path}", f"{live_dir}/{path}")
            return is_new

        paths = (
            storage.data_files(staging_dir)
            if pending["append"]
            else self._partitions(staging_dir)
        )
        moved = map_concurrently(self.spark, paths, move_if_new)
        if not pending["append"] and not all(moved.values()):
            self._copy_partitions(staging_dir, live_dir)
        empty_df = (
            self.spark.read.schema(self.schema).parquet().drop(*self.partition_by)
        )
        dirs_to_truncate = [
            f"{live_dir}/{partition}" for partition in pending["emptied"]
        ]
        map_concurrently(
            self.spark,
            dirs_to_truncate,
            lambda folder: _write_parquet(empty_df, folder, [], "static"),
        )
        self._journal.commit(pending=None)
        storage.discard(staging_dir)

    def _partitions(self, folder: str) -> set[str]:
        return {file.rpartition("/")[0] for file in self._storage.data_files(folder)}

    def _copy_partitions(self, staging_dir: str, live_dir: str) -> None:
        """Overwrite live partitions from staging, leaving the staged files intact for a retry."""
        session = self.spark.newSession()
        # Read one file per task to preserve the staged file sizes.
        for key, value in _NO_FILE_SPLIT_CONF.items():
            session.conf.set(key, value)
        _write_parquet(
            session.read.schema(self.schema).parquet(staging_dir),
            live_dir,
            self.partition_by,
            "dynamic",
        )

    def _stage(
        self, rows: DataFrame, notes: dict, append: bool, cleared: set[str]
    ) -> None:
        self.finish()
        schema = self.schema
        partition_by = self.partition_by
        if not partition_by:
            raise LedgerError(
                f"{self._folder} has no partitions, so it can only be replaced"
            )
        if mismatched_columns := set(rows.dtypes) - {
            (f.name, f.dataType.simpleString()) for f in schema
        }:
            raise LedgerError(
                f"only a full replace can give a table other columns: {mismatched_columns}"
            )
        staging_dir = self._storage.fresh_folder(f"{self._folder}/_data", "staged")
        try:
            _write_parquet(rows, staging_dir, partition_by, "static")
        except BaseException:
            self._storage.discard(staging_dir)
            raise
        unstaged_partitions = (
            cleared - self._partitions(staging_dir) if cleared else cleared
        )
        partitions_to_truncate = [
            p
            for p in unstaged_partitions
            if self._storage.has_files(f"{self.live_folder}/{p}")
        ]
        relative_path = staging_dir.removeprefix(f"{self._folder}/")
        self._journal.commit(
            schema=schema.jsonValue(),
            partition_by=partition_by,
            notes=self.notes | notes,
            pending={
                "staged": relative_path,
                "append": append,
                "emptied": partitions_to_truncate,
            },
        )
        self.finish()


def _write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = rows.write.options(
        partitionOverwriteMode=overwrite_mode, **NO_SUCCESS_FILE
    )
    writer.parquet(folder, "overwrite", list(partition_by) or None)
