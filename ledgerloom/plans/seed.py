"""Convert downloaded migration records to gzipped JSON lines and seed the ``migrations`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import LedgerError
from ledgerloom.scratch import Scratch, new_scratch_path
from ledgerloom.sinks.landing import LOSSLESS_JSON_OPTIONS
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.lines import strict_rows
from ledgerloom.sources.migrations import flatten_migrations, parse_pages
from ledgerloom.sources.tables import read_table

TABLE = "migrations"


class BadPageError(LedgerError):
    """Raised when a downloaded page is not an array of valid migration records."""


def write_seed(pages: DataFrame, seed_dir: str) -> None:
    """Flatten pages into gzipped JSON lines. An invalid page fails before any output is written."""
    with Scratch(pages.sparkSession, "pages") as scratch:
        parsed, first_invalid_page_id = scratch.keep_measured(
            parse_pages(pages), F.expr("min(if(records IS NULL, page_id, NULL))")
        )
        if first_invalid_page_id is not None:
            raise BadPageError(
                f"page {first_invalid_page_id} is not an array of well-formed migration records"
            )
        writer = flatten_migrations(parsed).write.options(**LOSSLESS_JSON_OPTIONS)
        writer.json(f"{seed_dir}/{TABLE}", mode="overwrite", compression="gzip")


def load_seed(seed_dir: str, warehouse: Warehouse) -> None:
    """Overwrite the table from the seed files. An invalid line fails before the table changes."""
    raw_df = warehouse.spark.read.text(f"{seed_dir}/{TABLE}", lineSep="\n")
    lines = raw_df.select(
        F.lit(TABLE).alias("table_name"), F.col("value").alias("line")
    )
    with strict_rows(lines, TABLE) as df:
        warehouse.replace(TABLE, df)


def seed(pages: DataFrame, seed_dir: str, warehouse: Warehouse) -> None:
    """Write the seed files and load the table from them."""
    write_seed(pages, seed_dir)
    load_seed(seed_dir, warehouse)


def seed_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new namespace from the downloaded pages and return its migrations table."""
    warehouse = Warehouse.temporary(spark)
    seed(
        read_table(spark, data_dir, "migration_pages"),
        new_scratch_path(spark, "seed"),
        warehouse,
    )
    return warehouse.table(TABLE)
