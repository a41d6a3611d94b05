"""Catalog queries bound to the dates hard-coded in their reference SQL."""

import inspect
from functools import partial

from ledgerloom.catalog import QUERIES
from tests.support.rows import day

_DATES_BY_PARAMETER = {
    "end": day("10-31"),
    "as_of": day("10-25"),
    "cutoff": day("10-01"),
}
_DATES_BY_QUERY = {
    "verify_load": {"ds": day("10-31")},
    "daily_load": {"ds": day("07-06")},
    "landing_missing": {"ds": day("07-07")},
    "warehouse_routine": {"days": (day("07-02"), day("07-05"), day("07-06"))},
    "checked_publish": {
        "days": (day("07-31"), day("08-31"), day("09-30"), day("10-31"))
    },
}


def with_sample_dates(query):
    """Bind a query's date parameters to the sample ledger's dates instead of today."""
    parameters = inspect.signature(query).parameters
    dates = {
        name: value for name, value in _DATES_BY_PARAMETER.items() if name in parameters
    }
    return partial(query, **dates | _DATES_BY_QUERY.get(query.__name__, {}))


SAMPLE_QUERIES = {name: with_sample_dates(query) for name, query in QUERIES.items()}
