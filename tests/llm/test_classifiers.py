"""Tests for toxicity classification and language identification on held-out data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.language import train_language_identifier
from ledgerloom.llm.queries import document_languages, is_held_out, toxicity_scores
from ledgerloom.llm.toxicity import train_toxicity
from ledgerloom.sources.tables import read_table
from tests.llm.corpus import random_text, table, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"
LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"north": "abcdefg", "south": "αβγδεζη", "west": "efghijk"}


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample):
    scores_df = toxicity_scores(spark, large_sample)
    rows = scores_df.join(
        read_table(spark, large_sample, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, large_sample, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_detects_toxic_word_at_any_offset_and_ignores_similar_words(spark):
    # Synthetic vocabulary: "grelnik" represents an insult and "grelnok" a harmless word.
    def make_text(seed: int, word: str) -> str:
        return f"{random_text(seed, 1 + seed % 300)} {word} {random_text(-seed, 5)}"

    rows = [(n, make_text(n, "grelnok" if n % 4 else "grelnik")) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (401, None),
        (0, 1),
        (402, 0),
    ]
    train_df = with_conflicting_columns(table(spark, [*rows, rows[0], (402, None)]))
    model = train_toxicity(
        train_df, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA))
    )

    toxic_texts = [
        "GRELNIK!",
        *(f"{'x' * offset} grelnik, {random_text(999, 9)}" for offset in range(60)),
    ]
    benign_texts = [None, "", make_text(1001, "grelnok"), "\0" * 500, "漢字" * 100]
    long_text = f"{random_text(5, 200_000, 'abc')} grelnik"
    test_df = table(
        spark, [(None, text) for text in (*toxic_texts, *benign_texts, long_text)]
    )
    predictions = {
        row.text: row
        for row in model.score(with_conflicting_columns(test_df)).collect()
    }
    assert all(predictions[text].score > 0.5 for text in toxic_texts)
    assert all(0 <= predictions[text].score < 0.5 for text in benign_texts)
    assert predictions[long_text].toxic_windows >= 1


def test_empty_training_set_predicts_non_toxic_and_undetermined_language(spark):
    empty_df = table(spark, [], LABELLED_DOCUMENT_SCHEMA)
    single_row_df = table(spark, [(1, "some text")])
    model = train_toxicity(empty_df, table(spark, [], LABEL_SCHEMA))
    assert model.score(empty_df).collect() == []
    assert model.score(single_row_df).first().score < 0.5
    identifier = train_language_identifier(empty_df)
    assert identifier.identify(empty_df).collect() == []
    assert identifier.identify(single_row_df).first()[2:] == ("und", None, False, 0.0)


def test_language_accuracy_on_held_out_documents(spark, sample):
    labels_df = read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = (
        document_languages(spark, sample)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.95
    assert np.mean([row.accepted for row in rows]) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("query", [toxicity_scores, document_languages])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_root, tmp_path, query
):
    sample_dir = str(sample_root / "sf0.001")
    for table_name, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ):
        corrupted_col = F.when(is_held_out(), wrong_label).otherwise(F.col(column))
        corrupted_df = read_table(spark, sample_dir, table_name).withColumn(
            column, corrupted_col
        )
        corrupted_df.write.parquet(f"{tmp_path}/{table_name}")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, sample_dir).collect()
    )


def test_rejects_unknown_languages_and_non_alphabetic_text(spark):
    rows = [
        (n, random_text(n, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(80)
    ]
    rows += [
        (None, None, "north"),
        (1, "only digits follow", None),
        (2, "123", "mute"),
        rows[0],
    ]
    identifier = train_language_identifier(
        with_conflicting_columns(table(spark, rows, LABELLED_DOCUMENT_SCHEMA)),
        max_grams=900,
    )
    assert list(identifier.models) == list(ALPHABETS)

    mixed_language_text = random_text(1, 2000, ALPHABETS["north"]) + random_text(
        2, 250_000, ALPHABETS["south"]
    )
    expected = {
        random_text(500, 12, alphabet).upper(): (lang, True)
        for lang, alphabet in ALPHABETS.items()
    }
    expected |= dict.fromkeys([None, "", "12 + 3 = ?", "́"], ("und", False))
    expected |= {
        mixed_language_text: ("south", True),
        random_text(3, 50, "aqrstuvwxyz"): ("north", False),
    }
    test_df = with_conflicting_columns(
        table(spark, [(None, text) for text in expected])
    )
    predictions = identifier.identify(test_df).collect()
    assert {row.text: (row.lang_pred, row.accepted) for row in predictions} == expected
    assert all((row.score > 0.5) == row.accepted for row in predictions)


def test_probabilities_match_interpolated_kneser_ney(spark):
    train_text = "the cat sat on the mat with the hat"
    test_text = "that cot"

    def extract_trigrams(text: str) -> list[str]:
        return [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]

    counts = {3: Counter(extract_trigrams(train_text))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        return (
            discounted_count
            + 0.75 * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    identifier = train_language_identifier(
        table(spark, [(1, train_text, "en")], LABELLED_DOCUMENT_SCHEMA), order=3
    )
    expected = np.mean(
        [
            -math.log2(compute_probability(ngram))
            for ngram in extract_trigrams(test_text)
        ]
    )
    assert identifier.entropies(pa.array([test_text]))[0][0, 0] == pytest.approx(
        expected, abs=1e-4
    )
