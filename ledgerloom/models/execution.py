"""Predict a transaction's gas usage and failure probability before it executes.

Both models use only the fields the sender signs. Per-action statistics are stored in a lookup
table and joined in, so the models scale to any number of entrypoints.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import is_before_day
from ledgerloom.functions.ledger import is_applied, is_failed, is_signed
from ledgerloom.models.linear import fit_logistic_regression, fit_linear_regression
from ledgerloom.operators.skew import Salting
from ledgerloom.periods import recent_cutoff
from ledgerloom.scratch import Scratch
from ledgerloom.sources.tables import read_transactions

# Use a regex so that the entrypoint can still be extracted from truncated parameters.
_ACTION_EXPR = r"""if(parameters IS NULL, 'transfer',
    'call ' || regexp_extract(parameters, r'"entrypoint"\s*:\s*"([^"]*)"'))"""

_PRIOR_ROWS = 20
"""Pseudo-count used to smooth an action's failure rate toward the global rate."""

_GAS_FEATURES = ("usual_gas", "octet_length(parameters)")

_GAS_HEADROOM_EXPR = "(log1p(greatest(gas_limit, 0)) - log1p(greatest(usual_gas, 0)))"
_FAILURE_FEATURES = (
    "parameters IS NOT NULL",
    "ln(failure_rate / (1 - failure_rate))",
    # Two sigmoid thresholds: the gas limit is far below typical usage, or too close for a call.
    f"if(gas_limit IS NULL, 0, 4 / (1 + exp(10 * ({_GAS_HEADROOM_EXPR} + 0.4))))",
    f"if(gas_limit IS NULL OR parameters IS NULL, 0, 4 / (1 + exp(20 * {_GAS_HEADROOM_EXPR})))",
)


class _ActionStats:
    """Median gas usage and failure rate per action (a plain transfer or an entrypoint call)."""

    def __init__(self, history: DataFrame) -> None:
        actions = history.groupBy(F.expr(_ACTION_EXPR).alias("action")).agg(
            F.percentile_approx(F.when(is_applied(), F.col("consumed_gas")), 0.5).alias(
                "gas"
            ),
            F.count("*").alias("tries"),
            F.count_if(is_failed()).alias("failures"),
        )
        global_stats_expr = """struct(
            coalesce(try_divide(sum(double(gas) * tries), sum(if(gas IS NULL, 0, tries))), 0),
            (coalesce(sum(failures), 0) + 1) / (coalesce(sum(tries), 0) + 2))"""
        scratch = Scratch(history.sparkSession, "actions")
        self._actions, (self._gas, self._rate) = scratch.keep_measured(
            actions, F.expr(global_stats_expr)
        )
        self._salting = Salting.of_counts(self._actions, ["action"], F.col("tries"))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``usual_gas`` and ``failure_rate``; unseen actions fall back to the global values."""
        with_action = df.withColumn("action", F.expr(_ACTION_EXPR))
        with_stats = self._salting.join(with_action, self._actions, "left").fillna(
            0, ["tries", "failures"]
        )
        smoothed_rate = (F.col("failures") + _PRIOR_ROWS * self._rate) / (
            F.col("tries") + _PRIOR_ROWS
        )
        return with_stats.withColumns(
            {
                "usual_gas": F.coalesce("gas", F.lit(self._gas)),
                "failure_rate": smoothed_rate,
            }
        )


def predict_gas(history: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``predicted_gas`` to calls, based on the entrypoint and the size of the parameters."""
    action_stats = _ActionStats(history)
    gas = fit_linear_regression(
        action_stats.apply(history), _GAS_FEATURES, "consumed_gas"
    )
    predicted = F.greatest(gas, F.lit(0.0)).alias("predicted_gas")
    return action_stats.apply(calls).select(*calls.columns, predicted)


def predict_failure(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``failure_score``, based on the action's failure rate and the gas limit headroom."""
    action_stats = _ActionStats(history)
    probability = fit_logistic_regression(
        action_stats.apply(history), _FAILURE_FEATURES, "status = 'failed'"
    )
    score = probability.alias("failure_score")
    return action_stats.apply(transactions).select(*transactions.columns, score)


def gas_usage_model(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Train on applied calls before ``cutoff`` and predict gas usage for the later ones."""
    cutoff = cutoff or recent_cutoff()
    signed = read_transactions(spark, data_dir).filter(is_signed() & is_applied())
    calls = signed.filter("parameters IS NOT NULL AND consumed_gas IS NOT NULL")
    scored = predict_gas(
        calls.filter(is_before_day(cutoff)), calls.filter(~is_before_day(cutoff))
    )
    return scored.select(
        "operation_hash", "content_index", "consumed_gas", "predicted_gas"
    )


def transaction_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Train on signed transactions before ``cutoff`` and predict failure for the later ones."""
    cutoff = cutoff or recent_cutoff()
    labeled = read_transactions(spark, data_dir).filter(
        is_signed() & (is_applied() | is_failed())
    )
    scored = predict_failure(
        labeled.filter(is_before_day(cutoff)), labeled.filter(~is_before_day(cutoff))
    )
    return scored.select(
        "operation_hash", "content_index", is_failed().alias("failed"), "failure_score"
    )
