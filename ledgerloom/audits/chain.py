"""Chain integrity audits for block levels and parent links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.running import WindowFrame, window_by_level, max_of
from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_table


def block_level_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing levels, duplicate levels and levels with conflicting blocks.

    A gap and a duplicate cancel out in the row count check, so this reports each separately.
    """
    blocks = read_table(spark, data_dir, "blocks").filter("level >= 0")
    levels = blocks.groupBy("level").agg(
        F.count("*").alias("rows"),
        F.expr("min(block_hash) != max(block_hash) AS is_contested"),
    )
    with_previous = window_by_level(spark).add(
        levels, previous=max_of("level", WindowFrame.EARLIER)
    )
    findings = with_previous.selectExpr("""stack(2,
            'gap', coalesce(previous + 1, 0), level - 1, 0L,
            if(is_contested, 'rival', 'repeat'), level, level, rows
        ) AS (defect, first_level, last_level, row_count)""")
    return findings.filter("first_level <= last_level AND row_count != 1")


def block_link_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with a missing or mismatched parent, and abandoned fork blocks.

    A valid parent is one level lower and has an earlier timestamp. A block is abandoned if it has
    no child while another block at the same level does.
    """
    raw_blocks = read_table(spark, data_dir, "blocks")
    blocks = raw_blocks.select(
        "block_hash", "level", "timestamp", "predecessor"
    ).distinct()
    parents = blocks.selectExpr(
        "block_hash AS predecessor", "struct(level, timestamp) AS parent"
    )
    joined = salted_join(
        blocks, parents, ["predecessor"], "left", skewed_like=raw_blocks
    ).selectExpr("*", "parent IS NOT NULL AND predecessor != block_hash AS has_parent")
    # Emit two rows per block: its own link status, and one marking its parent as having a child.
    link_flags = joined.selectExpr("""stack(2,
            block_hash, level, parent IS NULL,
            has_parent AND (parent.level != level - 1 OR parent.timestamp >= timestamp), false,
            if(has_parent, predecessor, NULL), parent.level, false, false, true
        ) AS (block_hash, level, parent_missing, parent_mismatch, is_continued)""")
    flags = ("parent_missing", "parent_mismatch", "is_continued")
    per_block = link_flags.filter("block_hash IS NOT NULL").groupBy(
        "block_hash", "level"
    )
    states = materialize(
        per_block.agg(*(F.bool_or(flag).alias(flag) for flag in flags)), "links"
    )
    candidates = states.filter("parent_missing OR parent_mismatch OR NOT is_continued")
    parent_levels = (
        states.filter("is_continued").selectExpr("level", "true AS goes_on").distinct()
    )
    return (
        salted_join(candidates, parent_levels, ["level"], "left")
        .selectExpr(
            "block_hash",
            "level",
            "parent_missing",
            "parent_mismatch",
            "NOT is_continued AND goes_on IS NOT NULL AS abandoned",
        )
        .filter("parent_missing OR parent_mismatch OR abandoned")
    )
