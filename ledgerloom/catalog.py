"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom import activity, audits, balances, consensus, graph, models, plans

PACKAGES = (plans, audits, balances, activity, consensus, graph, models)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
