"""Reference SQL definitions of the queries, in DuckDB's dialect.

Definitions favour clarity over scalability, and the tests validate the Spark code against them.
Each is stored in the ``sql`` directory of its query's package. A first line such as
``-- uses: book`` includes shared relations from ``ledgerloom/sql`` as CTEs.
For queries that take a date, the definition applies to the date hardcoded in its SQL.
"""

import re
from collections.abc import Callable
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame

from ledgerloom.schemas import LANDED_SCHEMAS, is_required

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return a query's reference SQL as one statement, or None if it has no fixed result."""
    query = query.func if isinstance(query, partial) else query
    package = query.__module__.rpartition(".")[0] or __package__
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    body = sql_file.read_text("utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the shared relations that ``sql`` transitively depends on, in topological order."""
    relations: dict[str, str] = {}
    uses_match = _USES_PATTERN.match(sql)
    for name in uses_match[1].split(", ") if uses_match else []:
        relation_sql = _shared_relation_sql(name)
        relations |= _resolve_dependencies(relation_sql) | {name: relation_sql}
    return relations


def _shared_relation_sql(name: str) -> str:
    if name != "declared_columns":
        return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    rows = ",\n".join(
        repr(
            (
                table,
                position,
                field.name,
                field.dataType.simpleString(),
                is_required(field),
            )
        )
        for table, schema in LANDED_SCHEMAS.items()
        for position, field in enumerate(schema)
    )
    return f"SELECT * FROM (VALUES\n{rows}) AS t(table_name, place, name, type, required)\n"
