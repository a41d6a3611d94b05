"""Base exception for the library."""


class LedgerError(Exception):
    """Raised when a job rejects its input or destination; the message explains what to fix."""
