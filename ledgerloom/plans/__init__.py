"""ETL jobs: export, load, seed, publish, repair and table maintenance.

Each job takes its inputs, landing area and warehouse as arguments. The functions exported here
run a job against a data directory, write to a fresh location and return the stored result.
"""

from ledgerloom.plans.export import (
    block_range_by_date,
    daily_export,
    export_balance_updates,
    export_blocks,
    export_operations,
)
from ledgerloom.plans.incremental import warehouse_routine
from ledgerloom.plans.load import (
    daily_load,
    export_load_verify,
    load_with_quarantine,
    strict_load_balance_updates,
)
from ledgerloom.plans.publish import checked_publish
from ledgerloom.plans.seed import seed_migrations
from ledgerloom.plans.upkeep import deduplicate_tables, operations_view

__all__ = [
    "block_range_by_date",
    "checked_publish",
    "daily_export",
    "daily_load",
    "deduplicate_tables",
    "export_balance_updates",
    "export_blocks",
    "export_load_verify",
    "export_operations",
    "load_with_quarantine",
    "operations_view",
    "seed_migrations",
    "strict_load_balance_updates",
    "warehouse_routine",
]
