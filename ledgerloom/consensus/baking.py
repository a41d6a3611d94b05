"""Baking metrics: block production, endorsements, block intervals and earnings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import WIDE_INTEGER, sum_or_zero
from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.ledger import is_frozen_update
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.ranks import percentile, top_n, with_ranks
from ledgerloom.operators.skew import salted_join
from ledgerloom.sources.tables import read_table

ENDORSEMENT_SLOTS = 32


def top_block_bakers(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the bakers with the most rows in ``blocks``, breaking ties by ascending address."""
    blocks = read_table(spark, data_dir, "blocks")
    counts = blocks.groupBy("baker").agg(F.count("*").alias("block_count"))
    return top_n(counts, [F.desc("block_count"), F.asc_nulls_last("baker")], limit)


def baker_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocks baked, slots endorsed, rewards, fees and block share per cycle and baker.

    Endorsements and earnings are attributed to their block's cycle. Releases of frozen funds are
    excluded from earnings.
    """
    cycle_blocks = read_table(spark, data_dir, "blocks").filter("cycle IS NOT NULL")
    blocks = cycle_blocks.select("block_hash", "cycle").distinct()
    cycle_sizes = blocks.groupBy("cycle").agg(F.count("*").alias("cycle_size"))
    cycle_lookup = salted_join(blocks, cycle_sizes, ["cycle"], skewed_like=cycle_blocks)

    baked = cycle_blocks.selectExpr("block_hash", "baker", "1 AS baked")
    endorsements = read_table(spark, data_dir, "endorsement_operations").selectExpr(
        "block_hash", "delegate AS baker", "size(slots) AS slots_endorsed"
    )
    earnings = (
        read_table(spark, data_dir, "balance_updates")
        .filter(is_frozen_update())
        .filter("change > 0 AND category IN ('rewards', 'fees')")
        .selectExpr(
            "block_hash",
            "delegate AS baker",
            "if(category = 'rewards', change, 0) AS rewards",
            "if(category = 'fees', change, 0) AS fees",
        )
    )
    activity = union_by_name(baked, endorsements, earnings).filter("baker IS NOT NULL")
    sums = [
        sum_or_zero(name).alias(name) for name in ("slots_endorsed", "rewards", "fees")
    ]
    per_block = activity.groupBy("block_hash", "baker").agg(
        F.max("baked").alias("baked"), *sums
    )
    return (
        salted_join(per_block, cycle_lookup, ["block_hash"], skewed_like=activity)
        .groupBy("cycle", "baker", "cycle_size")
        .agg(sum_or_zero("baked").alias("blocks_baked"), *sums)
        .selectExpr("* EXCEPT (cycle_size)", "blocks_baked / cycle_size AS block_share")
    )


def baker_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of block production per cycle.

    Reports the top baker's share and the minimum number of bakers that produced over a third and
    over half of the blocks. Blocks are deduplicated; those with a null cycle or baker are excluded.
    """
    blocks = read_table(spark, data_dir, "blocks").dropna(subset=["cycle", "baker"])
    bakers = blocks.groupBy("cycle", "baker").agg(
        F.count_distinct("block_hash").alias("each")
    )
    # Window over distinct counts, not bakers: n blocks yield at most sqrt(2n) distinct counts.
    histogram = (
        bakers.groupBy("cycle", "each")
        .count()
        .withColumn("made", F.expr("each * count"))
    )
    window = Window.partitionBy("cycle")
    cumulative = histogram.withColumns(
        {
            "all_made": F.sum("made").over(window),
            "made_by_busier": F.sum("made").over(window.orderBy(F.desc("each")))
            - F.col("made"),
        }
    )

    def min_bakers_above_share(divisor: int) -> Column:
        gap = f"(all_made div {divisor} - made_by_busier)"
        return sum_or_zero(
            F.expr(f"least(count, {gap} div each + 1)"), F.expr(f"{gap} >= 0")
        )

    return cumulative.groupBy("cycle").agg(
        F.sum("made").alias("block_count"),
        F.sum("count").alias("baker_count"),
        (F.max("each") / F.sum("made")).alias("top_share"),
        min_bakers_above_share(3).alias("bakers_for_third"),
        min_bakers_above_share(2).alias("bakers_for_half"),
    )


def endorsement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block's covered, missed and contested (claimed by multiple delegates) slots.

    Slot sets are encoded as bitmasks so that they can be merged by partial aggregation.
    """
    slots = range(ENDORSEMENT_SLOTS)
    mask_sql = f"""aggregate(
        filter(slots, slot -> slot >= 0 AND slot < {ENDORSEMENT_SLOTS}),
        0L, (mask, slot) -> mask | shiftleft(1L, int(slot)))"""
    claims = (
        read_table(spark, data_dir, "endorsement_operations")
        .selectExpr("block_hash", "delegate", f"{mask_sql} AS claimed")
        .groupBy("block_hash", "delegate")
        .agg(F.bit_or("claimed").alias("claimed"))
    )
    contested_count_sql = " + ".join(
        f"bigint(count_if(delegate IS NOT NULL AND getbit(claimed, {slot}) = 1) > 1)"
        for slot in slots
    )
    coverage = claims.groupBy("block_hash").agg(
        F.bit_or("claimed").alias("covered"),
        F.expr(contested_count_sql).alias("contested_count"),
        F.count("delegate").alias("endorser_count"),
    )
    blocks = read_table(spark, data_dir, "blocks")
    levels = blocks.groupBy("block_hash").agg(F.min("level").alias("level"))
    return (
        levels.join(coverage, "block_hash", "left")
        .fillna(0)
        .selectExpr(
            "block_hash",
            "level",
            "bigint(bit_count(covered)) AS covered_count",
            f"filter(sequence(0L, {slots[-1]}L), s -> getbit(covered, int(s)) = 0) AS missed_slots",
            "contested_count",
            "endorser_count",
        )
    )


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for the interval between each block and its predecessor.

    ``slowest_level`` is the level of the block that ends the longest interval.
    """
    raw_blocks = read_table(spark, data_dir, "blocks")
    blocks = raw_blocks.select(
        "block_hash", "level", "timestamp", "predecessor"
    ).distinct()
    parents = blocks.selectExpr(
        "block_hash AS predecessor", "timestamp AS parent_timestamp"
    )
    children = blocks.filter("predecessor != block_hash")
    histogram = (
        salted_join(children, parents, ["predecessor"], skewed_like=raw_blocks)
        .groupBy(
            utc_date().alias("date"),
            F.expr("unix_micros(timestamp) - unix_micros(parent_timestamp) AS wait"),
        )
        .agg(F.count("*").alias("count"), F.min("level").alias("level"))
    )
    total_micros = F.sum(F.col("wait").cast(WIDE_INTEGER) * F.col("count")).cast(
        "double"
    )
    return (
        with_ranks(histogram, ["date"], "wait")
        .groupBy("date")
        .agg(
            F.sum("count").alias("interval_count"),
            (total_micros / F.sum("count")).alias("mean_micros"),
            percentile("wait", 50).alias("median_micros"),
            F.max("wait").alias("max_micros"),
            F.max_by("level", "wait").alias("slowest_level"),
        )
    )
