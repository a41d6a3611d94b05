"""Read downloaded migration pages, each with a ``body`` holding a JSON array of nested records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from ledgerloom.functions import json_text
from ledgerloom.functions.sql_text import let, quote_name
from ledgerloom.schemas import MIGRATION_RECORD_SCHEMA


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each downloaded file as one page, using its path as the ``page_id``."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr("_metadata.file_path AS page_id", "value AS body")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page body once, returning ``page_id`` and the typed ``records``.

    ``records`` is null if the body is not an array of objects or has a value of the wrong type.
    """
    raw_expr = json_text.parse_json_strict(
        "body", f"array<{json_text.variant_struct_type(MIGRATION_RECORD_SCHEMA.names)}>"
    )
    fields_by_expr = {
        f"record.{quote_name(field.name)}": field for field in MIGRATION_RECORD_SCHEMA
    }
    has_bad_type = " OR ".join(
        json_text.is_unfit(*item) for item in fields_by_expr.items()
    )
    records_expr = f"""if(exists(raw, record -> record IS NULL OR {has_bad_type}), NULL,
        cast(raw AS {ArrayType(MIGRATION_RECORD_SCHEMA).simpleString()}))"""
    return pages.selectExpr(
        "page_id", f"{let('raw', raw_expr, records_expr)} AS records"
    )


def flatten_migrations(parsed_pages: DataFrame) -> DataFrame:
    """Flatten parsed pages into one ``migrations`` row per record."""
    return parsed_pages.selectExpr("inline(records)").selectExpr(
        "level",
        "timestamp",
        "block AS block_hash",
        "kind",
        "account.address",
        "balanceChange AS balance_change",
    )
