"""Tests comparing the skew-resistant operators with brute-force reference results."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.operators import ranks
from ledgerloom.operators.calendar import (
    count_active_intervals,
    fill_missing_days,
    split_by_month,
)
from ledgerloom.operators.frames import create_literal_df
from ledgerloom.operators.ranks import percentile, with_ranks
from ledgerloom.operators.running import (
    WindowFrame,
    BucketedWindow,
    window_by_level,
    max_of,
    min_of,
    hierarchical_buckets,
    sum_of,
)
from ledgerloom.operators.skew import SALT_COLUMN, Salting, salted_join
from tests.support.compare import collect_sorted, values
from tests.support.rows import day


def test_bucketed_windows_match_brute_force(huge):
    rng = random.Random(1)
    rows = [
        (key, level, rng.choice([None, -3, 1, 8]))
        for key in "ab"
        for level in [None, *sorted(rng.sample(range(-20, 40), 25))]
    ]
    result_df = window_by_level(huge, "key").add(
        create_literal_df(huge, rows, "key string, level bigint, x bigint"),
        earlier=sum_of("x", WindowFrame.EARLIER),
        later=sum_of("x", WindowFrame.LATER),
        overall=sum_of("x", WindowFrame.ALL),
        highest=max_of("x", WindowFrame.EARLIER),
        next_level=min_of("level", WindowFrame.LATER),
    )
    expected = []
    for index, (key, level, x) in enumerate(rows):
        preceding_values = [
            r[2] for r in rows[:index] if r[0] == key and r[2] is not None
        ]
        following_rows = [r for r in rows[index + 1 :] if r[0] == key]
        following_sum = sum(r[2] or 0 for r in following_rows)
        sums = (
            sum(preceding_values),
            following_sum,
            sum(preceding_values) + (x or 0) + following_sum,
        )
        expected.append(
            (
                key,
                level,
                x,
                *sums,
                max(preceding_values, default=None),
                following_rows[0][1] if following_rows else None,
            )
        )
    assert collect_sorted(result_df) == expected


def test_as_of_includes_only_null_and_lower_levels(huge):
    events = [
        ("a", None, 100),
        ("a", 1, 1),
        ("a", 5, 2),
        ("a", 5, 3),
        ("b", 9, 7),
        (None, 1, 50),
    ]
    rows = [("a", 1), ("a", 5), ("a", 5), ("a", 30), ("b", 9), ("c", 2)]
    result_df = window_by_level(huge, "key").as_of(
        create_literal_df(huge, rows, "key string, level bigint"),
        create_literal_df(huge, events, "key string, level bigint, x bigint"),
        "before",
        sum_of("x", WindowFrame.EARLIER),
    )
    assert [before for *_, before in collect_sorted(result_df)] == [
        100,
        101,
        101,
        106,
        0,
        0,
    ]


def test_percentiles_are_exact_over_full_bigint_range(huge):
    rng = random.Random(2)
    boundary_values = [-(2**63), 2**63 - 1, 2**63 - 2, 0, 0, -1]
    numbers = sorted(
        boundary_values
        + [rng.randint(-(9**n), 9**n) for n in range(19) for _ in range(7)]
    )
    histogram_df = create_literal_df(
        huge, Counter(numbers).items(), "x bigint, count bigint"
    )
    percents = range(1, 101, 3)
    result_df = with_ranks(histogram_df, [], "x").agg(
        *(percentile("x", p) for p in percents)
    )
    assert values(result_df) == [
        tuple(numbers[(p * len(numbers) + 99) // 100 - 1] for p in percents)
    ]


def test_candidate_pruning_preserves_top_n_rows(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MANY_TASKS_BYTES", 0)
    df = spark.range(5000, numPartitions=20).selectExpr("id % 1700 AS score", "id")
    expected = sorted(
        ((n % 1700, n) for n in range(5000)), key=lambda row: (-row[0], row[1])
    )
    assert values(ranks.top_n(df, [F.desc("score"), "id"], 25)) == expected[:25]


def test_hierarchical_buckets_propagate_aggregates_across_large_gaps(huge):
    numbers = sorted(
        {sign * 7**power for sign in (-1, 1) for power in range(22)} | {0, 2, 3}
    )
    df = create_literal_df(
        huge, [("a", n, 1) for n in numbers], "key string, n bigint, one bigint"
    )
    result_df = BucketedWindow(["key"], "n", hierarchical_buckets(huge, "n")).add(
        df,
        before=max_of("n", WindowFrame.EARLIER),
        after=sum_of("one", WindowFrame.LATER),
    )
    expected = zip(numbers, [None, *numbers], reversed(range(len(numbers))))
    assert collect_sorted(result_df, "n", "before", "after") == list(expected)


def test_salting_distributes_hot_key_with_duplicate_rows(spark):
    df = spark.range(3_000_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    salting = Salting.of(df, ["key"])
    salt_counts_df = (
        salting.scatter(df)
        .groupBy(F.col("key") == -1)
        .agg(F.count_distinct(SALT_COLUMN))
    )
    assert collect_sorted(salt_counts_df) == [
        (False, 1),
        (True, *salting.shards.values()),
    ]
    assert Salting.of(spark.range(3_000_000), ["id"]).is_hot is None


def test_hot_key_shard_count_is_proportional_to_row_count(huge):
    sizes = [
        ("half", 600),
        ("quarter", 300),
        ("mild", 150),
        ("cool", 100),
        ("cold", 50),
    ]
    counts_df = create_literal_df(huge, sizes, "key string, size bigint")
    salting = Salting.of_counts(counts_df, ["key"], F.col("size"))
    shard_counts = dict(salting.replicate(counts_df).groupBy("key").count().collect())
    assert shard_counts == {"half": 6, "quarter": 3, "mild": 2, "cool": 1, "cold": 1}


def test_salt_ignores_values_that_may_change_on_retry(huge):
    df = huge.range(600).withColumn("key", F.lit(1))
    salting = Salting.of(df, ["key"])
    initial_salts, retry_salts = (
        collect_sorted(salting.scatter(df.selectExpr("*", *exprs)), "id", SALT_COLUMN)
        for exprs in [("array(1, 2)", "0.1D + 0.2D"), ("array(2, 1)", "0.3D")]
    )
    assert initial_salts == retry_salts
    assert len({salt for _, salt in initial_salts}) == sum(salting.shards.values())


def test_salted_join_matches_regular_join_with_different_key_types(huge):
    keys = [1] * 20 + [2] * 9 + [None] * 9 + [3, 4]
    df = huge.range(len(keys)).withColumn(
        "key", F.lit(keys)[F.col("id")].cast("bigint")
    )
    lookup_df = create_literal_df(
        huge, [(1, "one"), (3, "three"), (None, "none")], "key int, name string"
    )
    assert Salting.of(df, ["key"]).is_hot
    for how in ("inner", "left", "semi", "anti"):
        assert collect_sorted(
            salted_join(df, lookup_df, ["key"], how)
        ) == collect_sorted(df.join(lookup_df, "key", how))


def test_calendar_operators(spark):
    intervals = [("06-01", "07-01"), ("07-01", "07-02"), ("07-04", "09-02")]
    intervals = create_literal_df(
        spark,
        [map(day, interval) for interval in intervals],
        "first_date date, last_date date",
    )
    active_counts_df = count_active_intervals(
        intervals, day("06-30"), day("07-04"), "n"
    )
    assert [n for _, n in collect_sorted(active_counts_df)] == [1, 2, 1, 0, 1]
    assert count_active_intervals(intervals, day("07-04"), day("06-30"), "n").isEmpty()
    assert collect_sorted(split_by_month(intervals), "first_date", "last_date")[
        -3:
    ] == [
        (day("07-04"), day("07-31")),
        (day("08-01"), day("08-31")),
        (day("09-01"), day("09-02")),
    ]
    series_df = create_literal_df(
        spark, [(day("07-02"), 1), (day("07-04"), 2)], "date date, n int"
    )
    assert [n for _, n in collect_sorted(fill_missing_days(series_df))] == [1, None, 2]
    assert [
        n for _, n in collect_sorted(fill_missing_days(series_df, day("07-01")))
    ] == [None, 1, None, 2]
