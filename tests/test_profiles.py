"""Tests comparing column profiles with statistics computed directly from the source data."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerloom.audits import column_profiles
from tests.support.compare import values
from tests.support.rows import LOADED_TABLES, row


def measure(value):
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    return len(value) if isinstance(value, str | list) else int(value)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample, ledger):
    proposal_lists = [[], [None], [None, None], ["a", None], [None, "a"], ["a"], [""]]
    edge_case_rows = [
        row("proposals_operations", proposals=names, source=" é😀 ")
        for names in proposal_lists
    ]
    return (
        sample
        if request.param == "sample"
        else ledger(proposals_operations=edge_case_rows)
    )


def test_statistics_are_exact_and_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = {}
    for table in LOADED_TABLES:
        for name, column in (
            pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().items()
        ):
            non_null_values = [value for value in column if value is not None]
            expected[table, name] = (
                len(column),
                len(column) - len(non_null_values),
                min(map(measure, non_null_values), default=None),
                max(map(measure, non_null_values), default=None),
                pytest.approx(len(set(map(repr, non_null_values))), rel=0.05),
            )
    profiles = values(column_profiles(spark, data_dir))
    assert len(profiles) == len(expected)
    assert {profile[:2]: profile[2:] for profile in profiles} == expected
