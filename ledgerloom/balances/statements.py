"""Block-level balance queries.

Exchange addresses appear in nearly every block, so these running sums use split windows to handle
the skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.balances.book import read_book
from ledgerloom.functions.amounts import credit, debit
from ledgerloom.functions.ledger import is_signed
from ledgerloom.operators.running import WindowFrame, window_by_level, sum_of
from ledgerloom.sources.tables import read_transactions


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's credits, debits and closing balance at every level with entries.

    Entries with a null level form the first row of the address's statement.
    """
    entries = read_book(spark, data_dir).filter("address IS NOT NULL")
    level_totals = entries.groupBy("address", "level").agg(
        F.count("*").alias("entry_count"),
        F.sum(credit("value")).alias("credits"),
        F.sum(debit("value")).alias("debits"),
    )
    with_net = level_totals.withColumn("net", F.expr("credits - debits"))
    balances = window_by_level(spark, "address").add(
        with_net, opening=sum_of("net", WindowFrame.EARLIER)
    )
    return balances.selectExpr(
        *level_totals.columns, "opening + net AS closing_balance"
    )


def balance_before_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed transactions with the sender's balance before the block and the share sent."""
    columns = ["level", "operation_hash", "content_index", "source", "amount"]
    signed_transactions = (
        read_transactions(spark, data_dir)
        .filter(is_signed())
        .filter("source IS NOT NULL")
    )
    entries = read_book(spark, data_dir).withColumnRenamed("address", "source")
    with_balance = window_by_level(spark, "source").as_of(
        signed_transactions.select(columns),
        entries,
        "balance_before",
        sum_of("value", WindowFrame.EARLIER),
    )
    return with_balance.selectExpr(
        *columns,
        "balance_before",
        "if(balance_before > 0, amount / balance_before, NULL) AS share_sent",
    )
