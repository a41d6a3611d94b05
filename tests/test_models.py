"""Tests for model holdout accuracy, temporal data leakage and detection of synthetic patterns."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom import models
from tests.support.compare import collect_sorted, collect_sql_rows, values
from tests.support.rows import at, day, delegation, origination, transfer

CUTOFF = "10-01"

# October data informed feature selection, so each model is also evaluated on an earlier month.
parametrize_cutoffs = pytest.mark.parametrize("cutoff", ["09-01", CUTOFF])


def roc_auc(labeled_scores):
    labels, scores = map(np.array, zip(*labeled_scores))
    assert ((0 <= scores) & (scores <= 1)).all()
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(params=["sf0.01", "sf0.1"])
def any_sample(request, sample_root):
    return str(sample_root / request.param)


@pytest.fixture(scope="module")
def sample_transactions(sample):
    return pq.read_table(f"{sample}/transaction_operations.parquet").to_pylist()


@parametrize_cutoffs
def test_failure_model_meets_auc_threshold(spark, any_sample, cutoff):
    scored_df = models.transaction_failure_model(spark, any_sample, day(cutoff))
    assert roc_auc(values(scored_df, "failed", "failure_score")) >= 0.75


@parametrize_cutoffs
def test_gas_model_mae_is_at_most_half_of_median_baseline(spark, any_sample, cutoff):
    [(median,)] = collect_sql_rows(
        f"""SELECT median(consumed_gas) FROM transaction_operations
           WHERE status = 'applied' AND internal_operation_index IS NULL
             AND parameters IS NOT NULL AND timestamp < '{at(cutoff)}'""",
        any_sample,
    )
    predictions_df = models.gas_usage_model(spark, any_sample, day(cutoff))
    actual, predicted = np.array(
        values(predictions_df, "consumed_gas", "predicted_gas")
    ).T
    assert (predicted >= 0).all()
    assert np.abs(actual - predicted).mean() <= np.abs(actual - median).mean() / 2


@parametrize_cutoffs
def test_churn_model_meets_auc_threshold(spark, large_sample, cutoff):
    churn_window = timedelta(days=30)
    scored_rows = collect_sorted(
        models.sender_churn_model(spark, large_sample, day(cutoff))
    )
    assert [row[:2] for row in scored_rows] == collect_sql_rows(
        f"""SELECT source, max(timestamp) < '{at(cutoff)}' FROM transaction_operations
           WHERE status = 'applied' AND source IS NOT NULL
             AND timestamp >= '{at(cutoff) - churn_window}' AND timestamp < '{at(cutoff) + churn_window}'
           GROUP BY source HAVING min(timestamp) < '{at(cutoff)}' ORDER BY source""",
        large_sample,
    )
    assert roc_auc(row[1:] for row in scored_rows) >= 0.62


@pytest.mark.parametrize(
    "model, score, rewritten",
    [
        (
            models.transaction_failure_model,
            "failure_score",
            {"status": "failed", "consumed_gas": 1},
        ),
        (
            models.gas_usage_model,
            "predicted_gas",
            {"consumed_gas": 1, "gas_limit": 1, "fee": 1},
        ),
        (models.sender_churn_model, "churn_score", {"source": "somebody else"}),
    ],
)
def test_holdout_outcomes_do_not_leak_into_scores(
    spark, sample, sample_transactions, ledger, model, score, rewritten
):
    def is_holdout_success(row):
        return (
            row["timestamp"] >= at(CUTOFF)
            and row["status"] == "applied"
            and row["consumed_gas"]
        )

    modified_rows = [
        row | rewritten if is_holdout_success(row) else row
        for row in sample_transactions
    ]
    before, after = (
        collect_sorted(model(spark, data_dir, day(CUTOFF)), score)
        for data_dir in (sample, ledger(transaction_operations=modified_rows))
    )
    assert np.array(after) == pytest.approx(np.array(before))


def test_out_of_distribution_rows_get_predictions(spark, ledger):
    call = {
        "parameters": '{"entrypoint": "swap"}',
        "consumed_gas": 500,
        "gas_limit": 600,
    }
    train_rows = [
        transfer("a", "b", **call),
        transfer("a", "b", **call | {"consumed_gas": 700}),
    ]
    train_rows += [transfer("a", "b", status="failed", gas_limit=1)]
    holdout_rows = [
        transfer(None, None, None, "10-02", parameters=text, consumed_gas=9)
        for text in ("", '{"entry')
    ]
    holdout_rows += [
        transfer("x", "y", -1, "10-02", gas_limit=limit) for limit in (-5, 0, 2**63 - 1)
    ]
    data_dir = ledger(transaction_operations=train_rows + holdout_rows)
    scores = values(
        models.transaction_failure_model(spark, data_dir, day(CUTOFF)), "failure_score"
    )
    assert len(scores) == 5 and all(0 <= score <= 1 for (score,) in scores)
    predictions = values(
        models.gas_usage_model(spark, data_dir, day(CUTOFF)), "predicted_gas"
    )
    assert len(predictions) == 2 and all(0 <= gas < 10_000 for (gas,) in predictions)


def test_segments_explain_most_of_the_variance(spark, any_sample):
    rows = np.array(
        [row[1:] for row in values(models.account_segments(spark, any_sample))]
    )
    log_features = np.log1p(rows[:, :4])
    segments = rows[:, 4]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(6))
    inertia = sum(
        scaled_features[segments == s].var(axis=0).sum() * (segments == s).sum()
        for s in range(6)
    )
    assert inertia <= 0.35 * scaled_features.size


def test_accounts_with_identical_features_share_segment_given_few_distinct_points(
    spark, ledger
):
    rows = [transfer("hub", name, 5) for name in "abc"] + [
        transfer("a", "a"),
        transfer("a", "b", 0),
    ]
    *receivers, hub = collect_sorted(
        models.account_segments(spark, ledger(transaction_operations=rows))
    )
    assert hub[:5] == ("hub", 3, 0, 15, 0)
    assert {row[1:] for row in receivers} == {(0, 1, 0, 5, 1 - hub[5])}


def test_owner_clusters_find_known_owners_without_merging_exchange_customers(
    spark, ledger
):
    customers = [f"customer{n}" for n in range(9)]
    edges = [("exchange", name, 100) for name in [*customers, "t1", "boss"]]
    edges += [(name, "exchange", 100) for name in customers[:3]]
    edges += [(name, "deposit", 10) for name in customers[3:5]] + [
        ("deposit", "wallet", 19)
    ]
    edges += [
        (*hop, 99 - n) for n, hop in enumerate(pairwise(["t1", "t2", "t3", "shop"]))
    ]
    edges += [("boss", "puppet1", 5), ("boss", "puppet2", 5)]
    data_dir = ledger(
        transaction_operations=[transfer(*edge) for edge in edges],
        origination_operations=[
            origination("boss", "vault"),
            origination("factory", "product", internal_operation_index=0),
        ],
        delegation_operations=[
            delegation(name, "baker", 1)
            for name in ["puppet1", "puppet2", *customers[6:]]
        ],
    )
    assert collect_sorted(models.owner_clusters(spark, data_dir)) == [
        ("boss", "boss", 4, ["common_funder", "creation"]),
        ("deposit", "deposit", 2, ["sweep"]),
        ("puppet1", "boss", 4, ["common_funder"]),
        ("puppet2", "boss", 4, ["common_funder"]),
        *((name, "t1", 3, ["trail"]) for name in ("t1", "t2", "t3")),
        ("vault", "boss", 4, ["creation"]),
        ("wallet", "deposit", 2, ["sweep"]),
    ]


def test_unusual_transfers_are_scored_against_sender_baseline(spark, ledger):
    rng = random.Random(4)
    rows = [
        transfer(
            sender,
            "shop",
            int(baseline * rng.uniform(0.8, 1.2)),
            f"07-{n + 1:02} 12:00:00",
        )
        for sender, baseline in [("small", 1_000), ("large", 10**9)]
        for n in range(30)
    ]
    rows += [
        transfer("small", "stranger", 10**9, "08-01 03:00:00"),
        transfer("newcomer", "shop", 10**9),
    ]
    rows += [transfer("large", "shop", 1_000, "08-01 12:00:00")]
    result_df = models.unusual_transfers(
        spark, ledger(transaction_operations=rows), limit=2
    )
    assert values(result_df, "source", "amount", "usual_amount") == [
        ("small", 10**9, pytest.approx(1_000, rel=0.1)),
        ("large", 1_000, pytest.approx(10**9, rel=0.1)),
    ]
