"""Run a job for each table as its file lands, and report the day's task outcomes."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audits.checks import CHECKS, run_daily_checks
from ledgerloom.concurrency import map_concurrently
from ledgerloom.errors import LedgerError
from ledgerloom.operators.frames import create_literal_df
from ledgerloom.schemas import LANDED_TABLES
from ledgerloom.sources.landing import LandingArea

POLL_SECONDS = 60

_log = logging.getLogger(__name__)


class TaskState(StrEnum):
    """The state of a task at the end of a run."""

    DONE = "done"
    WAITING = "waiting"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class TaskOutcome:
    """A task's state, its row count or expected and actual check values, and any error message."""

    state: TaskState
    row_count: int | None = None
    problem: str | None = None
    expected: int | None = None
    actual: int | None = None


@dataclass(frozen=True)
class LoadReport:
    """The outcome of each task in a run."""

    tasks: dict[str, TaskOutcome]

    @property
    def succeeded(self) -> bool:
        """Whether all tasks completed successfully."""
        return self.are_done(*self.tasks)

    def are_done(self, *tasks: str) -> bool:
        """Return whether all the given tasks completed successfully."""
        return all(self.tasks[task].state is TaskState.DONE for task in tasks)

    def log_problems(self) -> None:
        """Log a warning for each task that reported a problem."""
        for task, outcome in self.tasks.items():
            if outcome.problem:
                _log.warning("%s %s: %s", task, outcome.state, outcome.problem)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per task."""
        rows = [
            (task, outcome.state, outcome.row_count, outcome.expected, outcome.actual)
            for task, outcome in self.tasks.items()
        ]
        schema = "task string, state string, row_count bigint, expected bigint, actual bigint"
        return create_literal_df(spark, rows, schema)


def arrivals(landing: LandingArea, ds: date, timeout: timedelta) -> Iterator[str]:
    """Yield each table name as its file for ``ds`` lands, until all land or ``timeout`` expires."""
    deadline = time.monotonic() + timeout.total_seconds()
    pending = set(LANDED_TABLES)
    while True:
        landed = [
            t for t in LANDED_TABLES if t in pending and landing.has_landed(t, ds)
        ]
        yield from landed
        pending -= set(landed)
        if not pending or (remaining := deadline - time.monotonic()) <= 0:
            return
        time.sleep(min(POLL_SECONDS, remaining))


def load_on_arrival(
    landing: LandingArea, ds: date, timeout: timedelta, load: Callable[[str], int]
) -> LoadReport:
    """Call ``load``, which returns a row count, for each table as its file lands.

    Polling does not occupy a worker slot, and a late or failed table does not block the others.
    """

    def try_load(table: str) -> TaskOutcome:
        try:
            return TaskOutcome(TaskState.DONE, load(table))
        except (LedgerError, PySparkException, Py4JJavaError) as error:
            return TaskOutcome(TaskState.FAILED, problem=str(error))

    waiting = dict.fromkeys(
        LANDED_TABLES, TaskOutcome(TaskState.WAITING, problem=f"no file for {ds}")
    )
    return LoadReport(
        waiting
        | map_concurrently(landing.spark, arrivals(landing, ds, timeout), try_load)
    )


def run_load_checks(
    blocks: DataFrame | None, operations: DataFrame | None, ds: date
) -> dict[str, TaskOutcome]:
    """Run the daily checks for ``ds``, skipping any whose input table is None."""
    outcomes = dict.fromkeys(CHECKS, TaskOutcome(TaskState.SKIPPED))
    if blocks is None:
        return outcomes
    operations_or_empty = blocks.limit(0) if operations is None else operations
    for row in run_daily_checks(blocks, operations_or_empty, ds).collect():
        if operations is not None or row.check_name != "operations_count":
            state = TaskState.DONE if row.passed else TaskState.FAILED
            outcomes[row.check_name] = TaskOutcome(
                state, None, row.message, row.expected, row.actual
            )
    return outcomes
