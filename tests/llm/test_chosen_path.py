"""Tests for the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.chosen_path import ChosenPathJoin
from ledgerloom.llm.components import find_components
from ledgerloom.llm.queries import near_duplicate_classes
from ledgerloom.llm.shingles import hash_shingles, minhash_signatures
from ledgerloom.llm.tasks import Workspace
from tests.llm.corpus import (
    random_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
    random_words,
)


def brute_force_clusters(texts: dict[int, str | None]) -> set[tuple[int, int, int]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    adjacency = {doc_id: set() for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (overlap := len(a & b)) and overlap / (len(a) + len(b) - overlap) >= 0.8:
            adjacency[id_a].add(id_b)
            adjacency[id_b].add(id_a)
    component_ids = reference_connected_components(adjacency)
    return {(doc_id, component_ids[doc_id], len(adjacency[doc_id])) for doc_id in texts}


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edited = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        random_words(seed, n_edits),
    ):
        edited[index] = word
    return " ".join(edited)


def test_sample_clusters_match_brute_force(spark, sample):
    documents = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = brute_force_clusters(dict(zip(documents["doc_id"], documents["text"])))
    assert set(near_duplicate_classes(spark, sample).collect()) == expected


def test_handles_skewed_clusters_chains_and_edge_cases(spark):
    words = random_words(1, 400)
    long_doc_words = random_words(2, 60_000)
    texts = {
        -5: None,
        -4: "",
        -3: " \n ",
        -2: "Two  words",
        -1: "two WORDS\n",
        0: " ".join(words[:12]),
        1: " ".join(words[:14]),
        2: " ".join(words[:17]),
        3: " ".join(long_doc_words),
        2**62: apply_random_edits(long_doc_words, 3, 50),
    }
    texts |= {100 + n: " ".join(words[7 * n : 7 * n + 100]) for n in range(40)}
    texts |= {
        200 + n: apply_random_edits(random_words(4, 200), 1000 + n, n % 5)
        for n in range(150)
    }
    texts |= {
        400 + n: f"{random_text(5, 60)} {random_text(2000 + n, 25)}" for n in range(80)
    }
    rows = [*texts.items(), (0, texts[0]), (None, texts[0])]
    join = ChosenPathJoin(bucket_rows=8, block_rows=32)
    clusters_df = join.classes(with_conflicting_columns(table(spark, rows)))
    assert sorted(clusters_df.collect()) == sorted(brute_force_clusters(texts))


def test_empty_input_returns_no_clusters(spark):
    assert ChosenPathJoin().classes(table(spark, [])).collect() == []


def test_minhash_agreement_estimates_jaccard_similarity():
    paired_texts = [
        " ".join(random_words(seed, n_words))
        for seed in range(300)
        for n_words in (84, 104)
    ]
    hashes, offsets = hash_shingles(pa.array(paired_texts), 5)
    signatures = minhash_signatures(hashes, offsets[:-1])
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 128), rel=0.2)


def test_runs_needed_increases_with_depth_and_target_recall():
    assert ChosenPathJoin().runs_needed(3) < ChosenPathJoin().runs_needed(30)
    assert ChosenPathJoin().runs_needed(9) < ChosenPathJoin(
        target_recall=0.9999
    ).runs_needed(9)
    assert ChosenPathJoin(threshold=1).runs_needed(9) == 1


def test_finds_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    with Workspace(spark, "test") as workspace:
        actual = find_components(
            table(spark, edges, "a long, b long"), workspace
        ).collect()
    assert dict(actual) == dict.fromkeys(range(40), 0) | dict.fromkeys(
        [*range(100, 150), 200], 100
    )
    assert len(actual) == 91
