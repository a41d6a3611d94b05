"""Smart contract analytics: creators, shared scripts and call statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.ledger import called_entrypoint, is_applied, is_failed
from ledgerloom.operators.skew import with_group_size
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_table, read_transactions


def get_originated_contracts(originations: DataFrame) -> DataFrame:
    """Explode applied originations into one row per originated ``contract``."""
    applied = originations.filter(is_applied())
    exploded = applied.withColumn("contract", F.explode("originated_contracts"))
    return exploded.filter("contract IS NOT NULL")


def contract_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each originated contract with its creator, identical-script count and call statistics.

    If a contract has several originations, the earliest is used; ties are broken by creator and
    then script, ascending with nulls last. Subsequent steps carry only the script's digest.
    """
    earliest_expr = "min(struct(level, source IS NULL, source, script IS NULL, script))"
    originations = (
        get_originated_contracts(read_table(spark, data_dir, "origination_operations"))
        .groupBy("contract")
        .agg(F.expr(earliest_expr).alias("origination"))
        .selectExpr(
            "contract",
            "origination.source AS creator",
            "origination.level AS created_level",
            "sha2(origination.script, 256) AS digest",
        )
    )
    contracts = with_group_size(
        materialize(originations, "contracts"), "digest", "same_script_count"
    )
    call_stats = (
        read_transactions(spark, data_dir)
        .filter(is_applied())
        .groupBy(F.col("destination").alias("contract"))
        .agg(
            F.count("*").alias("call_count"),
            F.count_distinct("source").alias("caller_count"),
            F.sum("amount").alias("amount_received"),
            F.max("timestamp").alias("last_call_at"),
        )
    )
    registry = contracts.drop("digest").join(call_stats, "contract", "left")
    return registry.fillna(0, ["call_count", "caller_count", "amount_received"])


def entrypoint_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, distinct callers and mean gas per contract and entrypoint.

    Calls with malformed parameters or no entrypoint are grouped under a null entrypoint.
    """
    calls = read_transactions(spark, data_dir).filter(
        "destination IS NOT NULL AND parameters IS NOT NULL"
    )
    return calls.groupBy("destination", called_entrypoint().alias("entrypoint")).agg(
        F.count("*").alias("call_count"),
        F.count_if(is_failed()).alias("failed_count"),
        F.count_distinct("source").alias("caller_count"),
        F.avg(F.when(is_applied(), F.col("consumed_gas"))).alias("mean_gas"),
    )
