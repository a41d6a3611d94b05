"""Find the root of each node in a forest of arbitrary depth.

A node's state is its highest known ancestor (``top``, initially the node itself), the distance to
that ancestor (``depth``) and that ancestor's parent (``above``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import Scratch, materialize

_STATE_SCHEMA = "node string, parent string, top string, above string, depth bigint"


def find_roots(edges: DataFrame, sort_col: str) -> DataFrame:
    """Add ``top``, ``above`` and ``depth`` to edges with one row per ``node`` and its ``parent``.

    The root (``top``) is the first ancestor whose parent is null or not in the graph. All three
    columns are null for nodes in or descended from a cycle.

    ``sort_col`` names a column in which related nodes tend to have close values, such as the level.
    It only affects performance: edges within a batch are resolved locally, so distributed pointer
    jumping is needed only for the few nodes referenced from other batches.
    """
    with Scratch(edges.sparkSession, "forest") as scratch:
        sorted_edges = edges.repartitionByRange(sort_col, "node").sortWithinPartitions(
            sort_col
        )
        states = scratch.keep(
            _find_roots_within_batches(sorted_edges.select("node", "parent"))
        )
        referenced = states.selectExpr("above AS node").distinct()
        boundary_states = _jump_until_converged(
            states.join(referenced, "node", "semi"), scratch
        )
        resolved = _jump_pointers(states, boundary_states).selectExpr(
            "node",
            "parent",
            *(f"if(done, {c}, NULL) AS {c}" for c in ("top", "above", "depth")),
        )
        return materialize(resolved, "ancestors")


def _find_roots_within_batches(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parents = batch["node"], batch["parent"]
            parent_idx = pc.index_in(parents, value_set=nodes).fill_null(-1).to_numpy()
            top_idx = np.where(parent_idx < 0, np.arange(len(batch)), parent_idx)
            depth = (parent_idx >= 0).astype(np.int64)
            for _ in range(len(batch).bit_length()):
                top_idx, depth = top_idx[top_idx], depth + depth[top_idx]
            columns = [
                nodes,
                parents,
                nodes.take(top_idx),
                parents.take(top_idx),
                pa.array(depth),
            ]
            yield pa.record_batch(
                columns, names=["node", "parent", "top", "above", "depth"]
            )

    return edges.mapInArrow(resolve_batches, _STATE_SCHEMA)


def _jump_until_converged(states: DataFrame, scratch: Scratch) -> DataFrame:
    """Repeat pointer jumping until all nodes are resolved or cycles prevent further progress."""
    pending_agg = F.count_if(~F.col("done"))
    states, pending = scratch.keep_measured(
        states.withColumn("done", F.lit(False)), pending_agg
    )
    previous_pending = None
    while pending not in (0, previous_pending):
        previous_states = states
        previous_pending = pending
        updated = _jump_pointers(states.filter("NOT done"), states).unionByName(
            states.filter("done")
        )
        states, pending = scratch.keep_measured(updated, pending_agg)
        scratch.release(previous_states)
    return states


def _jump_pointers(states: DataFrame, targets: DataFrame) -> DataFrame:
    """Advance each node using the state of its ``above`` node; mark unmatched nodes ``done``."""
    ancestors = targets.selectExpr(
        "node AS above", "struct(top, above, depth, done) AS found"
    )
    return salted_join(states, ancestors, ["above"], "left").selectExpr(
        "node",
        "parent",
        "coalesce(found.top, top) AS top",
        "if(found IS NULL, above, found.above) AS above",
        "depth + coalesce(found.depth + 1, 0) AS depth",
        "coalesce(found.done, true) AS done",
    )
