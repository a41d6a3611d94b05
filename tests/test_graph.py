"""Test graph algorithms on difficult topologies: long paths, hubs and cycles."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest

from ledgerloom import graph
from tests.support.compare import collect_sorted, values
from tests.support.rows import block, migration, origination, transfer


@pytest.fixture
def network(ledger):
    return lambda edges: ledger(
        transaction_operations=[transfer(*edge) for edge in edges]
    )


def test_long_shuffled_path_is_one_connected_component(spark, network):
    path_vertices = [f"t{n:04}" for n in random.Random(1).sample(range(1500), 1500)]
    star_edges = [(f"s{n:02}", "hub") for n in range(40)]
    ignored_edges = [("x", "x"), ("x", None), ("hub", path_vertices[0], 0)]
    result = graph.transfer_components(
        spark, network([*pairwise(path_vertices), *star_edges, *ignored_edges])
    )
    assert Counter(values(result, "component", "component_size")) == {
        ("t0000", 1500): 1500,
        ("hub", 41): 41,
    }


def test_cycle_counts_with_hub_match_brute_force(huge, network):
    rng = random.Random(2)
    vertices = [f"n{n}" for n in range(18)]
    edges = {
        pair for pair in permutations(vertices, 2) if "n0" in pair or rng.random() < 0.2
    }
    expected = Counter(
        a for a, b, c in permutations(vertices, 3) if {(a, b), (b, c), (c, a)} <= edges
    )
    assert (
        dict(values(graph.transfer_cycles(huge, network([*edges, *edges])))) == expected
    )


def test_pagerank_matches_power_iteration(spark, network):
    edges = [
        (0, 1, 1),
        (0, 1, 2),
        (0, 2, 1),
        (1, 0, 7),
        (3, 2, 2**62),
        (3, 1, 2**62),
        (3, 1, 2**62),
    ]
    weights = np.zeros((4, 4))
    for source, destination, amount in edges:
        weights[source, destination] += amount
    weights[2] = 1
    scores = np.full(4, 0.25)
    for _ in range(3):
        scores = 0.15 / 4 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result = graph.account_rank(
        spark, network((str(a), str(b), x) for a, b, x in edges), iterations=3
    )
    assert [score for _, score in collect_sorted(result)] == pytest.approx(
        scores, rel=1e-12
    )


def test_fund_trace_extends_longer_path_with_earlier_arrival(spark, ledger):
    transfers = [
        ("o", "a", 50),
        ("o", "b", 11),
        ("b", "a", 12),
        ("a", "c", 13),
        ("c", "d", 14),
        ("o", "e", 10),
    ]
    data_dir = ledger(
        migrations=[
            migration("o", 1, kind="invoice", level=level) for level in (10, 40)
        ],
        transaction_operations=[
            transfer(a, b, level=level) for a, b, level in transfers
        ],
    )
    assert collect_sorted(graph.fund_trace(spark, data_dir, max_hops=3)) == [
        ("a", 1, 12),
        ("b", 1, 11),
        ("c", 3, 13),
        ("o", 0, 10),
    ]


def test_chain_segments_follow_predecessor_hashes_regardless_of_level(huge, ledger):
    rng = random.Random(3)
    edges = [(f"c{n}", f"c{n - 1}") for n in range(150)]
    edges += [(f"loop{n}", f"loop{(n + 1) % 16}") for n in range(16)] + [
        ("tail", "loop3")
    ]
    blocks = [
        block(rng.randrange(99), block_hash=block_hash, predecessor=parent_hash)
        for block_hash, parent_hash in edges
    ]
    result = {
        block_hash: rest
        for block_hash, *rest in values(
            graph.chain_segments(huge, ledger(blocks=blocks))
        )
    }
    assert result == {
        block_hash: (
            ["c0", int(block_hash[1:]), 150] if block_hash[0] == "c" else [None] * 3
        )
        for block_hash, _ in edges
    }


def test_self_originated_contract_has_no_lineage_root(spark, ledger):
    originations = [
        origination("owner", "factory", level=1),
        origination("usurper", "factory", level=2),
        origination("factory", "child", None, level=3),
        origination("self", "self", "below"),
    ]
    assert collect_sorted(
        graph.contract_lineage(spark, ledger(origination_operations=originations))
    ) == [
        ("below", "self", None, None, None),
        ("child", "factory", "owner", 2, 2),
        ("factory", "owner", "owner", 1, 2),
        ("self", "self", None, None, None),
    ]
