"""Start dates for the built-in queries. Date ranges end today by default."""

from datetime import date, timedelta

from ledgerloom.functions.dates import utc_today

CALENDAR_START = date(2018, 6, 30)
"""Network launch date and the start of every date spine."""

FIRST_FULL_MONTH = date(2018, 7, 1)
"""Start date for reports that require complete months."""


def recent_cutoff() -> date:
    """Return the training cutoff: models train on earlier dates and score the last 30 days."""
    return utc_today() - timedelta(days=30)
