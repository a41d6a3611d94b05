"""Build test rows from only the relevant fields, and write them as tables or landing files."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from ledgerloom.schemas import TABLE_SCHEMAS, is_required, operation_table

COMMON_KINDS = (
    "transaction",
    "endorsement",
    "delegation",
    "origination",
    "ballot",
    "proposals",
)
LOADED_TABLES = (
    "blocks",
    "balance_updates",
    "migrations",
    *map(operation_table, COMMON_KINDS),
)


def _record(string_fields="", long_fields="", **typed_fields):
    fields = dict.fromkeys(string_fields.split(), pa.string()) | dict.fromkeys(
        long_fields.split(), pa.int64()
    )
    return pa.struct(fields | typed_fields)


_STRING_LIST_TYPE = pa.list_(pa.string())
_UPDATES_TYPE = pa.list_(_record("kind contract delegate category", "change"))
_RESULT_TYPE = _record(
    "status",
    "consumed_gas storage_size",
    originated_contracts=_STRING_LIST_TYPE,
    balance_updates=_UPDATES_TYPE,
)
_COMMON_STRING_FIELDS = "kind source destination delegate parameters script"
_CONTENT_TYPE = _record(
    f"{_COMMON_STRING_FIELDS} manager_public_key public_key proposal ballot",
    "amount balance fee counter gas_limit storage_limit period",
    slots=pa.list_(pa.int64()),
    proposals=_STRING_LIST_TYPE,
    balance_updates=_UPDATES_TYPE,
    result=_RESULT_TYPE,
    internal=pa.list_(
        _record(_COMMON_STRING_FIELDS, "amount balance", result=_RESULT_TYPE)
    ),
)
_NODE_BLOCK_TYPE = _record(
    "block_hash predecessor operations_hash context protocol chain_id",
    "level proto validation_pass",
    timestamp=pa.timestamp("us", "UTC"),
    fitness=_STRING_LIST_TYPE,
    metadata=_record(
        "baker nonce_hash voting_period_kind",
        "consumed_gas cycle cycle_position voting_period voting_period_position",
        expected_commitment=pa.bool_(),
        balance_updates=_UPDATES_TYPE,
    ),
    operations=pa.list_(
        pa.list_(_record("hash branch signature", contents=pa.list_(_CONTENT_TYPE)))
    ),
)

ARROW_SCHEMAS = {
    **{table: to_arrow_schema(TABLE_SCHEMAS[table]) for table in LOADED_TABLES},
    "node_blocks": pa.schema(_NODE_BLOCK_TYPE),
    "landed_lines": pa.schema(
        _record("table_name line", "line_id", block_date=pa.date32())
    ),
    "migration_pages": pa.schema(_record("body", "page_id")),
}


def at(text):
    """Parse ``MM-DD`` or ``MM-DD HH:MM:SS`` as a UTC timestamp in 2018."""
    return datetime.fromisoformat(f"2018-{text}").replace(tzinfo=UTC)


def day(text):
    """Parse ``MM-DD`` as a date in 2018."""
    return date.fromisoformat(f"2018-{text}")


def row(table, when="07-01", **values):
    """Build a row for a table's schema, with defaults for any omitted required columns."""
    defaults = {
        "timestamp": when and at(when),
        "block_hash": f"B{values.get('level', 0)}",
    }
    for field in TABLE_SCHEMAS[table]:
        if isinstance(field.dataType, ArrayType):
            defaults[field.name] = []
        elif is_required(field):
            defaults.setdefault(field.name, 0 if field.dataType == LongType() else "x")
    return defaults | values


def block(level, when="07-01", **values):
    return row(
        "blocks",
        when,
        **{"level": level, "predecessor": f"B{max(level - 1, 0)}"} | values,
    )


def update(address, change, when="07-01", **values):
    defaults = {"kind": "contract", "contract": address, "change": change}
    return row("balance_updates", when, **defaults | values)


def migration(address, change, when="07-01", **values):
    return row("migrations", when, address=address, balance_change=change, **values)


def transfer(source, destination, amount=1, when="07-01", **values):
    defaults = {
        "source": source,
        "destination": destination,
        "amount": amount,
        "status": "applied",
    }
    return row("transaction_operations", when, **defaults | values)


def delegation(source, delegate, level, when="07-01", **values):
    defaults = {
        "source": source,
        "delegate": delegate,
        "level": level,
        "status": "applied",
    }
    return row("delegation_operations", when, **defaults | values)


def origination(source, *contracts, **values):
    defaults = {
        "source": source,
        "originated_contracts": list(contracts),
        "status": "applied",
    }
    return row("origination_operations", **defaults | values)


def node_block(level, when, *contents, **values):
    """Build a nested block with one operation group holding one operation with these contents."""
    operations = [[{"hash": f"o{level}", "contents": list(contents)}]]
    return block(level, when) | {"operations": operations} | values


def line(values):
    """Serialize a row as a JSON line in the export format."""
    return json.dumps(
        values, default=lambda timestamp: f"{timestamp:%Y-%m-%dT%H:%M:%S.%fZ}"
    )


def landed(*entries):
    """Build ``landed_lines`` rows from (table, ``MM-DD``, line) tuples."""
    return [
        {
            "line_id": line_id,
            "table_name": table,
            "block_date": day(partition_date),
            "line": text,
        }
        for line_id, (table, partition_date, text) in enumerate(entries)
    ]


def land_file(landing, table, partition_date, *lines):
    """Write a file directly to a landing partition, overwriting any file of the same name."""
    path = Path(landing.folder(table, day(partition_date)))
    path.mkdir(parents=True, exist_ok=True)
    (path / f"{table}.json").write_text("".join(f"{text}\n" for text in lines), "utf-8")


def write_table(path, table, rows):
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table]), path)


def write_tables(data_dir, tables):
    for table in ARROW_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
