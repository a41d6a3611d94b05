"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from types import TracebackType
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerloom.storage import Storage

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_roots: dict[str, str] = {}
_local_folders: list[tempfile.TemporaryDirectory] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # The directory is deleted when the interpreter exits.
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ledgerloom-", ignore_cleanup_errors=True
    )
    _local_folders.append(temp_dir)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _roots:
        _roots[shared_dir] = Storage(spark, shared_dir).temporary_folder(
            shared_dir, "ledgerloom"
        )
    return _roots[shared_dir]


class Scratch:
    """Materializes a job's intermediate results as Parquet tables on shared storage.

    This truncates the lineage, survives executor loss and gives the optimizer accurate sizes.
    As a context manager, it deletes its directories on exit. Otherwise they are retained until
    the application ends, so a DataFrame that reads them can be returned to the caller.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._root = get_scratch_root(spark)
        self._purpose = purpose
        self._storage = Storage(spark, self._root)
        self._folders: list[str] = []
        self._tables: dict[DataFrame, str] = {}

    def folder(self) -> str:
        """Return a new, unique scratch path."""
        path = self._storage.fresh_folder(self._root, self._purpose)
        self._folders.append(path)
        return path

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.folder()
        writer = df.write.options(**NO_SUCCESS_FILE)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
        self._tables[materialized_df] = path
        return materialized_df

    def keep_measured(
        self, df: DataFrame, metric: Column, *partition_by: str
    ) -> tuple[DataFrame, Any]:
        """Like ``keep``, but also return an aggregate ``metric`` observed during the write."""
        observation = Observation()
        materialized_df = self.keep(
            df.observe(observation, metric.alias("measure")), *partition_by
        )
        return materialized_df, observation.get["measure"]

    def release(self, df: DataFrame) -> None:
        """Delete the files behind a DataFrame returned by ``keep``. It must not be read again."""
        if df in self._tables:
            self._storage.discard(self._tables.pop(df))

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        for path in self._folders:
            self._storage.discard(path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage for output that the caller will read."""
    return Scratch(spark, purpose).folder()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` for a result that reads it several times or outlives its inputs."""
    return Scratch(df.sparkSession, purpose).keep(df)
