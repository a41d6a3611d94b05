"""Generate a small, random, synthetic ledger full of the edge cases the schemas allow.

Values have low cardinality, so ties and duplicate keys are common. Every optional value can be
null, one hot address has a third of the rows, and timestamps cluster at day and calendar boundaries.
"""

import json
import random
from datetime import timedelta

from pyspark.sql.types import ArrayType, BooleanType, LongType, TimestampType

from ledgerloom.schemas import LANDED_TABLES, TABLE_SCHEMAS, is_required
from tests.support.rows import COMMON_KINDS, at, landed, line

# The last two addresses sort in opposite orders by code point and by UTF-16 code unit.
_ADDRESSES = ["hub"] * 6 + [
    "a",
    "A",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "",
    "é",
    "～",
    "\U0001f600",
]
_DAYS = "05-30 06-29 06-30 07-01 07-08 07-31 08-01 08-15 09-30 10-01 10-24 10-25 10-31 11-02"
_TIMES = ["00:00:00", "00:30:00", "01:00:00.000001", "12:00:00", "23:59:59.999999"]
_PARAMETERS = [
    '{"entrypoint": "swap", "value": {"entrypoint": "inner"}}',
    '{"value": [1, "é\\n"], "entrypoint": "Swap "}',
    ' {"entrypoint": ""}\n',
    '{"entrypoint": "swap", "value": {"cut',
    '{"entrypoint": "swap"} trailing',
    '{"entrypoint": 7}',
    '[{"entrypoint": "swap"}]',
    "",
]
_DOMAINS = {
    **dict.fromkeys(["source", "destination", "delegate", "baker"], _ADDRESSES),
    **dict.fromkeys(["address", "contract", "originated_contracts"], _ADDRESSES),
    **dict.fromkeys(["change", "balance_change"], [-7, -5, -5, 0, 5, 5, 7, 2**53 + 1]),
    **dict.fromkeys(["amount", "fee"], [-1, 0, 1, 1, 2, 1000, 1001, 2**53 + 1]),
    "status": ["applied"] * 7 + ["failed", "backtracked", "Applied"],
    "type": [
        "block",
        "operation_metadata",
        "operation_result",
        "internal_operation_result",
    ],
    "kind": ["contract"] * 4 + ["freezer"] * 4 + ["invoice", "Contract"],
    "category": ["deposits", "fees", "rewards", "Fees"],
    "ballot": ["yay", "nay", "pass", "Yay"],
    "counter": range(40),
    "slots": [-1, 0, 1, 2, 31, 32, 64],
    "parameters": _PARAMETERS,
}
_INVALID_VALUES = [
    1.0,
    "1.0",
    "word",
    2**63,
    True,
    [],
    [1, "x"],
    {"a": 1},
    "2018-02-30T00:00:00Z",
    None,
]
_ROW_COUNTS = {
    "balance_updates": 220,
    "transaction_operations": 260,
    "origination_operations": 12,
}


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def instant(self, days=_DAYS):
        return at(f"{self.pick(days.split())} {self.pick(_TIMES)}")

    def some(self, factory, max_length=3):
        """Generate a list that may be null, empty or contain null elements."""
        if self.chance(0.1):
            return None
        return [
            None if self.chance(0.1) else factory()
            for _ in range(self.random.randint(0, max_length))
        ]

    def value(self, name, data_type):
        if isinstance(data_type, ArrayType):
            return self.some(lambda: self.value(name, data_type.elementType)) or []
        if data_type == TimestampType():
            return self.instant()
        domains_by_type = {LongType(): [0, 1], BooleanType(): [False, True]}
        return self.pick(
            _DOMAINS.get(name) or domains_by_type.get(data_type, ["p", "P", "q"])
        )

    def row(self, table):
        def should_be_null(field):
            nullable = not is_required(field) and not isinstance(
                field.dataType, ArrayType
            )
            return nullable and self.chance(
                0.7 if field.name.startswith("internal") else 0.1
            )

        fields = TABLE_SCHEMAS[table]
        return {
            f.name: None if should_be_null(f) else self.value(f.name, f.dataType)
            for f in fields
        }

    def with_copies(self, rows):
        return self.random.sample(rows, len(rows)) + self.random.sample(
            rows, len(rows) // 6
        )

    def blocks(self):
        """Generate blocks with gaps, forks, broken links, out-of-order timestamps and a cycle."""
        timestamps = sorted(self.instant() for _ in range(50))
        rows = [
            self.row("blocks")
            | {
                "block_hash": f"B{n}",
                "level": n + self.pick([0, 0, 0, 0, -1, -2]),
                "timestamp": self.instant() if self.chance(0.1) else timestamp,
                "predecessor": f"B{n - self.pick([1] * 12 + [0, 2, 2, 99])}",
            }
            for n, timestamp in enumerate(timestamps)
        ]
        rows[45]["predecessor"], rows[46]["predecessor"] = "B46", "B45"
        return rows

    def rows_of_blocks(self, table, blocks):
        rows = []
        for _ in range(_ROW_COUNTS.get(table, 70)):
            row, block = self.row(table), self.pick(blocks)
            for name in ("level", "timestamp", "block_hash"):
                if row[name] is not None and self.chance(0.95):
                    row[name] = block[name]
            rows.append(row)
        return self.with_copies(rows)

    def node_block(self, level):
        def generate_updates():
            return self.some(lambda: self.row("balance_updates"))

        def generate_content():
            fields = {
                k: v
                for kind in COMMON_KINDS
                for k, v in self.row(f"{kind}_operations").items()
            }
            fields |= {
                "slots": self.pick([None, [3]]),
                "proposals": [],
                "originated_contracts": None,
            }
            result = (
                None
                if self.chance(0.2)
                else fields | {"balance_updates": generate_updates()}
            )
            kind = self.pick([*COMMON_KINDS, "reveal", "undeclared", None])
            return fields | {
                "kind": kind,
                "result": result,
                "balance_updates": generate_updates(),
            }

        def generate_operation():
            contents = self.some(
                lambda: generate_content() | {"internal": self.some(generate_content)}
            )
            return {
                "hash": self.pick("xyz"),
                "branch": self.pick([None, "b"]),
                "contents": contents,
            }

        header = self.row("blocks")
        return header | {
            "block_hash": f"N{level}",
            "level": level - self.chance(0.1),
            "timestamp": self.instant("07-01 07-03 07-05"),
            "fitness": ["00"],
            "metadata": (
                None
                if self.chance(0.2)
                else header | {"balance_updates": generate_updates()}
            ),
            "operations": self.some(lambda: self.some(generate_operation), 4) or [],
        }

    def landed_line(self, table, corruption_rate):
        row = self.row(table) | {
            "timestamp": self.instant("06-30 07-01 07-02 07-03 07-06 07-07")
        }
        row = {
            k: [x for x in v if x is not None] if isinstance(v, list) else v
            for k, v in row.items()
        }
        row["level"] = self.pick([str, int])(self.random.randrange(30))
        if self.chance(0.3):
            row[self.pick(["Level", "extra", "a.b", ""])] = self.pick(
                [None, 1.5, {"deep": [1]}]
            )
        if self.chance(corruption_rate):
            row[self.pick(list(row))] = self.pick(_INVALID_VALUES)
        text = line(dict(self.random.sample(list(row.items()), len(row))))
        if self.chance(corruption_rate / 2):
            return self.pick(
                [text[:-1], text + text, f"[{text}]", f"{text},", "null", "17"]
            )
        return self.pick([None, "", " \t"]) if self.chance(0.1) else text

    def landed_lines(self):
        partition_dates = "06-29 06-30 07-02 07-03 07-06".split()
        level_ranges = [
            "0,5",
            "3,9",
            "3,4",
            "9,9",
            "20,25",
            "7,2",
            "007,012",
            "-1,4",
            "1, 2",
            "1,2,3",
            None,
        ]
        entries = [
            ("blocks_meta", self.pick(partition_dates), self.pick(level_ranges))
            for _ in range(16)
        ]
        entries += [
            ("Blocks", "07-08", "{}"),
            ("blocks", "07-04", None),
            ("blocks_meta", "07-05", ""),
        ]
        for index, table in enumerate(LANDED_TABLES):
            corruption_rate = 0.4 if index % 3 == 0 and table != "blocks" else 0
            for _ in range(40 if table in ("blocks", *_ROW_COUNTS) else 8):
                entries.append(
                    (
                        table,
                        self.pick(partition_dates),
                        self.landed_line(table, corruption_rate),
                    )
                )
        return landed(*self.with_copies(entries))

    def page(self):
        def generate_record():
            migration = self.row("migrations")
            fields = {
                "level": migration["level"],
                "timestamp": migration["timestamp"]
                and migration["timestamp"] + timedelta(microseconds=7),
                "block": migration["block_hash"],
                "kind": migration["kind"],
                "account": self.pick(
                    [None, {}, {"alias": 1, "address": migration["address"]}]
                ),
                "balanceChange": migration["balance_change"],
                "quote": {"rate": 1.5},
            }
            return json.loads(
                line({k: v for k, v in fields.items() if self.chance(0.9)})
            )

        records = [generate_record() for _ in range(self.pick([0, 1, 9]))]
        return json.dumps(
            records, indent=self.pick([None, 2]), ensure_ascii=self.chance(0.5)
        )


def generate_edge_case_tables(seed):
    """Generate rows for every table in a data directory."""
    generator = _DataGenerator(seed)
    blocks = generator.blocks()
    child_tables = [
        "balance_updates",
        "migrations",
        *(f"{kind}_operations" for kind in COMMON_KINDS),
    ]
    return {
        "blocks": generator.with_copies(blocks),
        **{table: generator.rows_of_blocks(table, blocks) for table in child_tables},
        "node_blocks": generator.with_copies(
            [generator.node_block(level) for level in range(14)]
        ),
        "landed_lines": generator.landed_lines(),
        "migration_pages": [
            {"page_id": page_id, "body": generator.page()} for page_id in range(8)
        ],
    }
