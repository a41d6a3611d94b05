"""Language identification with an interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all training texts and estimates the models; see Chen and Goodman, "An
empirical study of smoothing techniques for language modeling" (1998). Each model is stored as two
lookup tables sorted by hash. A text is assigned the language with the lowest cross-entropy, in bits
per character, and is rejected if that exceeds the language's calibrated threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sql_text import complex_literal
from ledgerloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    find_runs,
    slice_batches,
)
from ledgerloom.llm.char_grams import (
    ngrams_to_strings,
    iter_char_ngrams,
    hash_ngrams,
    hash_ngram_strings,
)
from ledgerloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Workspace,
    map_batches,
    with_computed_columns,
)

UNDETERMINED = "und"

_DISCOUNT = 0.75
_ALPHABET_SIZE = 1 << 16
_CALIBRATION_FOLDS = 10
# The mean over n characters deviates by at most roughly this many bits divided by sqrt(n).
_OUTLIER_BITS = 9.0
_CUTOFFS_TYPE = "map<string, struct<size: int, rarity: long>>"


class SortedHashLookup:
    """A lookup table keyed by 64-bit hash and queried with binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        self._hashes, indices = np.unique(hashes, return_index=True)
        self._values = values[indices].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        indices = np.searchsorted(self._hashes, hashes) % len(self._hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and per-context backoff weights for one language."""

    shares: SortedHashLookup
    backoffs: SortedHashLookup
    letters: int

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            probability *= self.backoffs.get(hash_ngrams(ngrams[:, start:-1]), 1.0)
            probability += self.shares.get(hash_ngrams(ngrams[:, start:]), 0.0)
        return probability


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their rejection thresholds for long texts, in bits per character."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, float]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``bits`` per character, ``accepted``, and a ``score`` from 0 to 1.

        The full ``text`` is scored, and ties go to the language that sorts first. A rejected text
        still reports its best language. Null texts and texts without letters are rejected as
        ``und`` with score 0 and null bits, as is every text if no language was trained. Rows are
        scored independently, using only ``text``. Existing output columns are overwritten.
        """
        identifier_bc = documents.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, bits double, accepted boolean, score double"
        return with_computed_columns(
            documents, "text", lambda texts: identifier_bc.value.judge(texts), schema
        )

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count."""
        bits = np.zeros((len(texts), len(self.models)))
        char_counts = np.zeros(len(texts))
        for text_idx, ngram_idx, unique_ngrams in iter_char_ngrams(texts, self.order):
            starts, counts = find_runs(run_start_mask(text_idx))
            char_counts[text_idx[starts]] += counts
            for lang_idx, model in enumerate(self.models.values()):
                # Quantise to 2^-16 bits so sums are exact and independent of how texts are chunked.
                surprisal = (
                    np.round(-np.log2(model.probabilities(unique_ngrams)) * 65536)
                    / 65536
                )
                bits[text_idx[starts], lang_idx] += np.add.reduceat(
                    surprisal[ngram_idx], starts
                )
        return bits / char_counts.clip(1)[:, None], char_counts

    def judge(self, texts: pa.Array) -> dict:
        """Compute the output columns of ``identify`` for a batch of texts."""
        entropies, char_counts = self.entropies(texts)
        is_scorable = (char_counts > 0) & bool(self.models)
        entropies = np.column_stack([entropies, np.where(is_scorable, np.inf, -1.0)])
        best_idx = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        scale = np.sqrt(char_counts.clip(1))
        threshold = (
            np.array([*map(self.limits.get, self.models), 0.0])[best_idx]
            + _OUTLIER_BITS / scale
        )
        # The score is a softmax over all languages and rejection, sharper for longer texts.
        logits = (bits[:, None] - np.column_stack([entropies, threshold])) * scale[
            :, None
        ]
        return {
            "lang_pred": pa.array([*self.models, UNDETERMINED]).take(best_idx),
            "bits": pa.array(bits, mask=~is_scorable),
            "accepted": is_scorable & (bits <= threshold),
            "score": is_scorable * np.exp2(-np.logaddexp2.reduce(logits, axis=1)),
        }


def train_language_identifier(
    documents: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    target_recall: float = 0.995,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a ``lang``, without deduplicating rows.

    The models hold at most ``max_grams`` n-grams in total, the shortest and most frequent of each
    language; pruned n-grams back off to shorter contexts. Rejection is calibrated on a 10% holdout
    with models trained on the rest. Each threshold lies halfway between the entropies of
    in-language and other-language texts, or higher if needed to accept ``target_recall`` of the
    in-language texts.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    examples = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    examples = examples.select("lang", "text", is_holdout.alias("held_back"))
    partial_counts = map_batches(
        examples,
        lambda batches: _count(batches, order),
        "lang string, gram string, n long, seen long",
    )
    with Workspace(documents.sparkSession, "languages") as workspace:
        counts = workspace.keep(
            partial_counts.groupBy("lang", "gram").sum().toDF(*partial_counts.columns)
        )
        models = _estimate_models(counts.drop("seen"), order, max_grams)
        calibration_models = _estimate_models(
            counts.selectExpr("lang", "gram", "seen AS n"), order, max_grams
        )
    thresholds = {lang: math.log2(model.letters) + 1 for lang, model in models.items()}
    thresholds |= _calibrate_thresholds(
        LanguageIdentifier(order, calibration_models, thresholds),
        examples,
        target_recall,
    )
    return LanguageIdentifier(order, models, thresholds)


def _count(batches: Batches, order: int) -> Iterator[pa.Table]:
    """Count n-grams per language, over all texts (``n``) and excluding the holdout (``seen``)."""
    for batch in batches:
        for lang in batch["lang"].unique():
            tables = []
            for batch_slice in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text", SLICE_BYTES
            ):
                is_train = ~batch_slice["held_back"].to_numpy(zero_copy_only=False)
                for text_idx, ngram_idx, unique_ngrams in iter_char_ngrams(
                    batch_slice["text"], order
                ):
                    train_counts = np.bincount(
                        ngram_idx[is_train[text_idx]], minlength=len(unique_ngrams)
                    )
                    counts = {"n": np.bincount(ngram_idx), "seen": train_counts}
                    tables.append(
                        pa.table({"gram": ngrams_to_strings(unique_ngrams), **counts})
                    )
            if tables:
                grouped = pa.concat_tables(tables).group_by("gram", use_threads=False)
                sums = grouped.aggregate([("n", "sum"), ("seen", "sum")])
                sums = sums.rename_columns({"n_sum": "n", "seen_sum": "seen"})
                yield sums.append_column("lang", pa.repeat(lang, len(sums)))


def _estimate_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Estimate models from highest-order n-gram counts; lower orders use continuation counts."""
    highest_order = counts.filter("n > 0")
    exploded = highest_order.selectExpr(
        "lang", "gram", f"explode(sequence(1, {order})) AS size"
    )
    suffixes = (
        exploded.filter("size > 1")
        .selectExpr("lang", "right(gram, size) AS gram")
        .distinct()
    )
    lower_orders = suffixes.groupBy("lang", F.expr("substring(gram, 2)")).count()
    ngrams = highest_order.union(lower_orders).withColumn(
        "context", F.expr("left(gram, length(gram) - 1)")
    )

    context_window = Window.partitionBy("lang", "context")
    max_per_lang = max_grams // max(highest_order.select("lang").distinct().count(), 1)
    retained = ngrams.withColumn("total", F.sum("n").over(context_window)).filter(
        _within_ngram_budget(ngrams, max_per_lang)
    )
    discounted = F.col("n") - _DISCOUNT
    entries = retained.select(
        "lang",
        "gram",
        "context",
        (discounted / F.col("total")).alias("share"),
        (1 - F.sum(discounted).over(context_window) / F.col("total")).alias("backoff"),
    ).toArrow()

    models = {}
    for lang in sorted(entries["lang"].unique().to_pylist()):
        lang_entries = entries.filter(pc.equal(entries["lang"], lang))
        models[lang] = CharacterModel(
            SortedHashLookup(
                hash_ngram_strings(lang_entries["gram"], order),
                lang_entries["share"].to_numpy(),
            ),
            SortedHashLookup(
                hash_ngram_strings(lang_entries["context"], order),
                lang_entries["backoff"].to_numpy(),
            ),
            pc.sum(pc.equal(lang_entries["context"], "")).as_py(),
        )
    return models


def _within_ngram_budget(ngrams: DataFrame, max_per_lang: int) -> Column:
    """Build a filter for up to ``max_per_lang`` of each language's shortest, most frequent n-grams.

    The cutoff comes from a histogram by length and count, which avoids sorting the n-grams.
    """
    sort_key = F.struct(F.length("gram").alias("size"), (-F.col("n")).alias("rarity"))
    histogram = ngrams.groupBy("lang", sort_key.alias("worth")).count()
    running_total = F.sum("count").over(Window.partitionBy("lang").orderBy("worth"))
    within_budget = histogram.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_per_lang
    )
    cutoffs = within_budget.groupBy("lang").agg(F.max("worth")).collect()
    cutoffs_sql = complex_literal(
        {lang: cutoff.asDict() for lang, cutoff in cutoffs}, _CUTOFFS_TYPE
    )
    return sort_key <= F.expr(f"{cutoffs_sql}[lang]")


def _calibrate_thresholds(
    identifier: LanguageIdentifier, examples: DataFrame, target_recall: float
) -> dict:
    """Return rejection thresholds for the languages that have holdout texts."""
    identifier_bc = examples.sparkSession.sparkContext.broadcast(identifier)

    def compute_entropies(texts: pa.Array) -> dict:
        entropies, char_counts = identifier_bc.value.entropies(texts)
        offsets = np.arange(len(texts) + 1) * entropies.shape[1]
        # Rounding keeps cardinality low, so exact percentiles need little memory.
        return {
            "entropies": to_list_array(entropies.round(2).ravel(), offsets),
            "size": char_counts,
        }

    schema = "entropies array<double>, size long"
    scored = with_computed_columns(
        examples.filter("held_back"), "text", compute_entropies, schema
    ).filter("size > 0")
    languages = F.lit(list(identifier.models)).cast("array<string>")
    exploded = scored.select(
        "lang", F.explode(F.map_from_arrays(languages, "entropies"))
    )
    in_lang_entropy = F.when(F.col("lang") == F.col("key"), F.col("value"))
    other_entropy = F.when(F.col("lang") != F.col("key"), F.col("value"))
    stats = exploded.groupBy("key").agg(
        F.median(in_lang_entropy),
        F.percentile(in_lang_entropy, target_recall),
        F.median(other_entropy),
    )
    return {
        lang: max(
            (
                median
                + min(other_median or math.inf, 2 * identifier.limits[lang] - median)
            )
            / 2,
            quantile,
        )
        for lang, median, quantile, other_median in stats.collect()
        if median is not None
    }
