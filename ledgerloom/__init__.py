"""Export, load, verify and analyse a blockchain ledger with Spark."""

__version__ = "0.1.0"
