"""A directory of tables and views, exposed as a namespace in the Spark catalog.

All definitions are stored in the directory, so they persist across sessions without a metastore.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.concurrency import map_concurrently
from ledgerloom.errors import LedgerError
from ledgerloom.functions.dates import with_block_date
from ledgerloom.functions.sql_text import quote_name, quote_literal
from ledgerloom.journal import Journal
from ledgerloom.schemas import COMMON_COLUMNS, operation_table
from ledgerloom.scratch import new_scratch_path
from ledgerloom.storage import Storage
from ledgerloom.stored_table import StoredTable

OPERATIONS_VIEW = "operations"
DAY_PARTITION_COLUMNS = ("block_date",)

_log = logging.getLogger(__name__)


class TableNotEmptyError(LedgerError):
    """Raised when a destination that must not be overwritten already contains rows."""


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Add ``block_date`` and rebalance on it: one task for a small day, many for a large one."""
    return sort_for_storage(
        with_block_date(rows).hint("rebalance", *DAY_PARTITION_COLUMNS)
    )


def sort_for_storage(rows: DataFrame) -> DataFrame:
    """Sort within partitions by date and level, roughly halving file size versus random order."""
    return rows.sortWithinPartitions(
        [c for c in (*DAY_PARTITION_COLUMNS, "level") if c in rows.columns]
    )


def build_operations_query(kinds: Sequence[str], include_date: bool = True) -> str:
    """Build SQL that unions the common columns of the operation tables, tagged by kind.

    ``include_date`` adds ``block_date``, so filtering on it prunes partitions in every table.
    """
    columns = ", ".join(map(quote_name, COMMON_COLUMNS))
    return " UNION ALL ".join(
        f"SELECT {columns}, {quote_literal(kind)} AS operation_kind{', block_date' * include_date}"
        f" FROM {quote_name(operation_table(kind))}"
        for kind in kinds
    )


class Warehouse:
    """A set of tables and views. Each table is a ``StoredTable`` at ``{location}/{table}``.

    The warehouse journal stores view definitions and links to external tables. The namespace is
    created if it does not exist, and its catalog entries are refreshed from storage on access.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str) -> None:
        self.spark = spark
        self.namespace = namespace
        self._storage = Storage(spark, location)
        self.location = self._storage.absolute(location)
        self._registered: dict[str, Any] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)}"
            f" LOCATION {quote_literal(self.location)}"
        )
        catalog_location = unquote(
            spark.catalog.getDatabase(quote_name(namespace)).locationUri
        )
        if not self.lies_at(catalog_location):
            raise LedgerError(
                f"namespace {namespace} lies at {catalog_location}, not at {self.location}"
            )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Open the warehouse at ``location`` under a new, unique namespace."""
        return cls(spark, f"ledger_{uuid.uuid4().hex}", location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create a warehouse on shared storage whose files last until the application ends."""
        return cls.at(spark, new_scratch_path(spark, "warehouse"))

    @property
    def state(self) -> dict[str, Any]:
        """The current ``views`` and ``links``, plus any metadata committed with them."""
        return {"views": {}, "links": {}} | Journal(self._storage, self.location).state

    def lies_at(self, path: str) -> bool:
        """Return whether ``path`` resolves to this warehouse's location."""
        return self._storage.absolute(path) == self.location

    def name(self, relation: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{quote_name(self.namespace)}.{quote_name(relation)}"

    def exists(self, relation: str) -> bool:
        """Return whether the table or view exists."""
        state = self.state
        return (
            relation in state["views"] | state["links"] or self._stored(relation).exists
        )

    def table(self, relation: str) -> DataFrame:
        """Read a table or view as of its last completed write."""
        if not self._register(relation, self.state):
            raise LedgerError(f"there is no table {self.name(relation)}")
        return self.spark.table(self.name(relation))

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run a query with unqualified table and view names and ``:name`` parameter markers."""
        return self.spark.sql(self._resolved(query, self.state), args=parameters)

    def stored(self, table: str) -> StoredTable:
        """Open a table for writing, first completing any interrupted commit."""
        stored_table = self._stored(table)
        stored_table.finish()
        return stored_table

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table; a failed write leaves it unchanged."""
        self.stored(table).replace(rows)

    def replace_by_day(self, table: str, rows: DataFrame, **metadata: Any) -> None:
        """Like ``replace``, but partition by UTC date of ``timestamp``, dropping stale dates."""
        self.stored(table).replace(
            rebalance_by_day(rows), DAY_PARTITION_COLUMNS, **metadata
        )

    def save_new(self, table: str, rows: DataFrame) -> None:
        """Save a query result as a table; raise if the destination already contains rows."""
        exists = self.exists(table)
        _log.info(
            "%s %s", self.name(table), "exists" if exists else "does not exist yet"
        )
        if not exists:
            staging_dir = self._storage.fresh_folder(self.location, "_draft")
            try:
                rows.write.parquet(staging_dir)
                self._storage.move(staging_dir, self._folder(table))
            finally:
                self._storage.discard(staging_dir)
        elif self._stored(table).exists and self.table(table).isEmpty():
            self.replace(table, rows)
        else:
            raise TableNotEmptyError(
                f"{self.name(table)} is a view or already holds rows"
            )

    def switch(
        self,
        views: Mapping[str, str] | None = None,
        links: Mapping[str, tuple[str, StructType]] | None = None,
        **metadata: Any,
    ) -> None:
        """Atomically create or replace views and external Parquet table links (path, schema)."""
        journal = Journal(self._storage, self.location)
        link_entries = {
            table: {
                "folder": self._storage.absolute(path),
                "schema": schema.jsonValue(),
                "since": journal.length,
            }
            for table, (path, schema) in (links or {}).items()
        }
        changes = metadata | {
            "views": journal.state.get("views", {}) | dict(views or {}),
            "links": journal.state.get("links", {}) | link_entries,
        }
        if journal.state | changes != journal.state:
            journal.commit(**changes)

    def replace_operations_view(self, kinds: Sequence[str]) -> DataFrame:
        """Create or replace the view over the operation tables of ``kinds``, and return it."""
        self.switch(views={OPERATIONS_VIEW: build_operations_query(kinds)})
        return self.table(OPERATIONS_VIEW)

    def register(self) -> None:
        """Refresh all catalog entries in the namespace, for readers that use a metastore."""
        state = self.state
        map_concurrently(
            self.spark, self._tables(state), lambda table: self._register(table, state)
        )
        for view in state["views"]:
            self._register(view, state)

    def _folder(self, table: str) -> str:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", table):
            raise LedgerError(
                f"{table!r} is no name of lower-case letters, digits and underscores"
            )
        return f"{self.location}/{table}"

    def _stored(self, table: str) -> StoredTable:
        return StoredTable(self.spark, self._folder(table))

    def _tables(self, state: Mapping) -> set[str]:
        dir_names = self._storage.names(self.location)
        return {
            *state["links"],
            *(name for name in dir_names if re.fullmatch(r"[a-z]\w*", name)),
        }

    def _resolved(self, query: str, state: Mapping, within: str | None = None) -> str:
        """Prefix a query with CTEs that resolve unqualified names to this warehouse's relations."""
        tokens = set(re.findall(r"\w+", query.lower())) - {within}
        tables = tokens & self._tables(state)
        is_registered = map_concurrently(
            self.spark, tables, lambda table: self._register(table, state)
        )
        is_registered |= {
            view: self._register(view, state) for view in tokens & state["views"].keys()
        }
        names = sorted(filter(is_registered.get, is_registered))
        ctes = ", ".join(
            f"{quote_name(n)} AS (SELECT * FROM {self.name(n)})" for n in names
        )
        return f"{'WITH ' * bool(names)}{ctes} (\n{query.rstrip().rstrip(';')}\n)"

    def _register(self, relation: str, state: Mapping) -> bool:
        """Refresh a relation's catalog entry; return False if the relation does not exist."""
        if query := state["views"].get(relation):
            self._declare_view(relation, self._resolved(query, state, within=relation))
        elif link := state["links"].get(relation):
            if self._registered.get(relation) != link:
                schema = StructType.fromJson(link["schema"])
                backing_table = f"{relation}_files"
                partition_by = [
                    column for column in DAY_PARTITION_COLUMNS if column in schema.names
                ]
                self._declare(backing_table, schema, partition_by, link["folder"])
                self._declare_view(
                    relation, f"SELECT * FROM {self.name(backing_table)}"
                )
                self._registered[relation] = link
        elif (stored_table := self._stored(relation)).exists:
            if self._registered.get(relation) != stored_table.version:
                self._declare(
                    relation,
                    stored_table.schema,
                    stored_table.partition_by,
                    stored_table.live_folder,
                )
                self._registered[relation] = stored_table.version
        else:
            return False
        return True

    def _declare_view(self, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def _declare(
        self, table: str, schema: StructType, partition_by: Sequence[str], path: str
    ) -> None:
        name = self.name(table)
        columns = ", ".join(map(quote_name, partition_by))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
            f" {f'PARTITIONED BY ({columns})' if columns else ''} LOCATION {quote_literal(path)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
