"""Toxicity classifier that compares a window's compressed size under two zstandard dictionaries.

Toxic text is mostly non-toxic text with a few discriminative words. The default dictionary trainer
keeps frequent substrings, which both classes share, so the dictionaries are trained contrastively:

* The toxic dictionary holds word prefixes that cover the toxic texts and are rare in the others.
* The ordinary dictionary holds hard negatives: non-toxic substrings that also match those prefixes.
  They are appended to the toxic dictionary too, so a harmless word that resembles an insult
  compresses equally well under both.

Texts are split into overlapping windows, so a single toxic passage is detected at any text length.
Calibration sets the compression gain that flags a window and maps flagged counts to a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    parent_indices,
    concat_ranges,
)
from ledgerloom.llm.tasks import Batches, Workspace, map_batches, with_computed_columns

# Zstandard stores fewer than 64 literals raw, so a window's compressed size reflects only matches.
_WINDOW, _STRIDE = 60, 48
# Zero padding after the window keeps the frame compressed even if the window has no match.
_FRAME_BYTES = 96
_FRAME_BATCH_SIZE = 1 << 14
_MIN_MATCH = 5
_MAX_SEGMENT = _WINDOW - _STRIDE
_MAX_GAIN = 5
_MIN_EVIDENCE = 8.0
_COVERED_WEIGHT = 0.4
_NON_TOXIC_COST = 0.5
_PRIOR_PRECISION = 0.1

_NORMALIZATION_TABLE = np.array(
    [b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, the gain threshold in bytes, and the regression weights."""

    toxic: bytes
    ordinary: bytes
    min_gain: int = 1
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and the ``toxic_windows`` count over the whole ``text``.

        Null or empty text scores the same as any text with no flagged windows. Rows are scored
        independently, regardless of their other columns. Existing output columns are overwritten.
        """

        def score_batch(texts: pa.Array) -> dict:
            counts = self.count_windows(texts)
            features = _build_features(counts[:, self.min_gain], counts[:, 0])
            score = _sigmoid(features @ self.weights)
            return {"score": score, "toxic_windows": counts[:, self.min_gain]}

        return with_computed_columns(
            documents, "text", score_batch, "score double, toxic_windows long"
        )

    def count_windows(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: total windows, then those that gain at least 1, 2, ... bytes."""
        toxic = _build_compressor(self.toxic)
        ordinary = _build_compressor(self.ordinary)
        counts = np.zeros((len(texts), _MAX_GAIN + 1), np.int64)
        for text_indices, frames in _iter_frames(texts):
            gain = _compressed_lengths(ordinary, frames) - _compressed_lengths(
                toxic, frames
            )
            np.add.at(counts, (text_indices, gain.clip(0, _MAX_GAIN)), 1)
        return counts[:, ::-1].cumsum(axis=1)[:, ::-1]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    max_segments: int = 2000,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``sample_rows`` labels per class are sampled by a hash of the id, and the toxic
    dictionary is selected from at most ``max_segments`` candidates. Null labels and ids are
    ignored, and texts are deduplicated. Without toxic examples every score is below 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    valid_labels = valid_labels.selectExpr("doc_id", "int(toxic) AS toxic")
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    id_hash = F.xxhash64("doc_id")
    class_samples = [
        valid_labels.filter(f"toxic = {label}").orderBy(id_hash).limit(sample_rows)
        for label in (0, 1)
    ]
    sampled_labels = F.broadcast(class_samples[0].union(class_samples[1]))
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduplicated = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with Workspace(documents.sparkSession, "toxicity") as workspace:
        normalized = with_computed_columns(
            deduplicated,
            "text",
            lambda texts: {"text": _normalize_texts(texts)},
            "text string",
        )
        sample, toxic_share = workspace.keep_measured(normalized, F.avg("toxic"))
        segments = (
            _select_discriminative_segments(sample, toxic_share, max_segments)
            if toxic_share and toxic_share < 1
            else []
        )
        hard_negatives = (
            _find_hard_negatives(sample.filter("toxic = 0"), segments)
            if segments
            else []
        )
        model = ToxicityModel(
            _build_dictionary_content(segments + hard_negatives),
            _build_dictionary_content(hard_negatives),
        )
        return _calibrate(model, sample, class_counts)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase, replace non-alphanumeric ASCII with spaces, and pad both ends with a space."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, offsets = flatten_bytes(pc.utf8_lower(padded))
    return to_binary_array(_NORMALIZATION_TABLE[data], offsets)


def _iter_frames(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all windows in batches of (text indices, zero-padded frames to compress)."""
    data, offsets = flatten_bytes(_normalize_texts(texts))
    window_counts = np.maximum(-((_WINDOW - _STRIDE - np.diff(offsets)) // _STRIDE), 1)
    text_indices = parent_indices(window_counts)
    starts = offsets[text_indices] + _STRIDE * concat_ranges(0, window_counts)
    sizes = np.minimum(offsets[text_indices + 1] - starts, _WINDOW)
    view = sliding_window_view(
        np.concatenate([data, np.zeros(_FRAME_BYTES, np.uint8)]), _FRAME_BYTES
    )
    for batch_start in range(0, len(text_indices), _FRAME_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _FRAME_BATCH_SIZE)
        mask = np.arange(_FRAME_BYTES, dtype=np.uint8) < sizes[batch, None].astype(
            np.uint8
        )
        yield text_indices[batch], view[starts[batch]] * mask


def _build_dictionary_content(segments: list[str]) -> bytes:
    """Join segments with newlines. Windows contain no newlines, so no match spans two entries."""
    return "\n".join(["\n" * 8, *segments, "\n" * 8]).encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH,
        search_log=4,
        window_log=max(len(content).bit_length() + 1, 10),
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, frames: np.ndarray
) -> np.ndarray:
    contents = frames.view(f"V{_FRAME_BYTES}").ravel().tolist()
    return np.fromiter(
        map(len, map(compressor.compress, contents)), np.int64, len(frames)
    )


def _select_discriminative_segments(
    sample: DataFrame, toxic_share: float, limit: int
) -> list[str]:
    """Select word prefixes that cover the toxic texts and are unlikely to occur there by chance."""
    words = sample.selectExpr(
        "xxhash64(text) AS example",
        "toxic",
        "explode(array_distinct(split(text, ' '))) AS word",
    ).filter(f"octet_length(word) >= {_MIN_MATCH - 2}")
    prefix_lengths = f"sequence(3, least(length(word) + 2, {_MAX_SEGMENT}))"
    prefixes = words.selectExpr("*", f"explode({prefix_lengths}) AS size").selectExpr(
        "example", "toxic", "left(concat(' ', word, ' '), size) AS segment"
    )
    segment_stats = (
        prefixes.filter(f"octet_length(segment) >= {_MIN_MATCH}")
        .groupBy("segment")
        .agg(
            F.expr("collect_set(if(toxic = 1, example, NULL)) AS examples"),
            F.expr("count_if(toxic = 0) AS ordinary"),
        )
    )
    # Log-likelihood ratio of 95% of the texts with the segment being toxic versus the base rate.
    log_ratio = F.size("examples") * np.log(
        max(0.95, (1 + toxic_share) / 2) / toxic_share
    )
    log_ratio += F.col("ordinary") * np.log(min(0.05 / (1 - toxic_share), 0.5))
    ranked = segment_stats.filter(log_ratio >= _MIN_EVIDENCE).orderBy(
        log_ratio.desc(), F.length("segment").desc(), "segment"
    )
    return _greedy_set_cover(ranked.limit(limit).toArrow())


def _greedy_set_cover(candidates: pa.Table) -> list[str]:
    """Greedily select segments to cover the toxic examples until the marginal gain is too small."""
    example_ids, offsets = flatten_lists(candidates["examples"])
    unique_ids, example_indices = np.unique(example_ids, return_inverse=True)
    candidate_indices = parent_indices(np.diff(offsets))
    costs = _NON_TOXIC_COST * candidates["ordinary"].to_numpy()
    weights, selected = np.ones(len(unique_ids)), []
    while (
        len(costs)
        and (
            gains := np.bincount(candidate_indices, weights[example_indices]).round(6)
            - costs
        ).max()
        > 1
    ):
        best = gains.argmax()
        selected.append(candidates["segment"][best].as_py())
        weights[example_indices[offsets[best] : offsets[best + 1]]] *= _COVERED_WEIGHT
        is_extension = pc.starts_with(candidates["segment"], selected[-1]).to_numpy()
        is_prefix = [
            selected[-1].startswith(segment)
            for segment in candidates["segment"].to_pylist()
        ]
        costs[is_extension | is_prefix] = np.inf
    return selected


def _find_hard_negatives(non_toxic: DataFrame, segments: list[str]) -> list[str]:
    """Return the maximal proper substrings of toxic segments found in multiple non-toxic texts."""
    substrings = {
        segment[start:end]
        for segment in segments
        for end in range(len(segment) + 1)
        for start in range(end)
    }
    patterns = {
        substring
        for substring in substrings - set(segments)
        if len(substring.encode()) >= _MIN_MATCH
    }
    if not patterns:
        return []

    def match_patterns(batches: Batches) -> Iterator[pa.Table]:
        automaton = ahocorasick.Automaton()
        for pattern in patterns:
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        for batch in batches:
            matches_per_text = (
                {pattern for _, pattern in automaton.iter(text.as_py())}
                for text in batch["text"]
            )
            yield pa.table(
                {
                    "part": [
                        pattern for matches in matches_per_text for pattern in matches
                    ]
                }
            )

    counts = (
        map_batches(non_toxic.select("text"), match_patterns, "part string")
        .groupBy("part")
        .count()
    )
    frequent = {row.part for row in counts.filter("count > 1").collect()}
    return sorted(
        frequent
        - {pattern[1:] for pattern in frequent}
        - {pattern[:-1] for pattern in frequent}
    )


def _calibrate(
    model: ToxicityModel, sample: DataFrame, class_counts: dict[int, int]
) -> ToxicityModel:
    """Select the gain threshold with the lowest loss, reweighting to the original class counts."""

    def count_batch_windows(texts: pa.Array) -> dict:
        counts = model.count_windows(texts)
        return {
            "counts": to_list_array(
                counts.ravel(), np.arange(len(counts) + 1) * counts.shape[1]
            )
        }

    examples = (
        with_computed_columns(sample, "text", count_batch_windows, "counts array<long>")
        .drop("text")
        .toArrow()
    )
    counts = flatten_lists(examples["counts"])[0].reshape(-1, _MAX_GAIN + 1)
    labels = examples["toxic"].to_numpy()
    order = np.lexsort((*counts.T, labels))
    counts, labels = counts[order], labels[order]
    sample_counts = np.bincount(labels, minlength=2).clip(1)
    sample_weight = (
        np.array([class_counts.get(label, 0) for label in (0, 1)]) / sample_counts
    )[labels]
    fits = {
        gain: _fit_logistic_regression(
            _build_features(counts[:, gain], counts[:, 0]), labels, sample_weight
        )
        for gain in range(1, _MAX_GAIN + 1)
    }
    best_gain = min(fits, key=lambda gain: fits[gain][0])
    return replace(model, min_gain=best_gain, weights=fits[best_gain][1])


def _build_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Build flagged-window density features. Texts with no flagged windows get the base rate."""
    has_flagged = flagged_counts > 0
    return np.column_stack(
        [
            np.ones(len(flagged_counts)),
            has_flagged,
            np.log1p(flagged_counts),
            has_flagged * np.log(window_counts),
        ]
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
) -> tuple[float, tuple]:
    """Fit by Newton's method and return (loss, weights). The prior favors the non-toxic class."""
    prior = np.array([-1.0, 0.0, 0.0, 0.0])

    def loss(weights: np.ndarray) -> float:
        logit = features @ weights
        penalty = _PRIOR_PRECISION / 2 * np.square(weights - prior).sum()
        return sample_weight @ (np.logaddexp(0, logit) - labels * logit) + penalty

    weights, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-6:
        probability = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weight * (probability - labels)
        ) + _PRIOR_PRECISION * (weights - prior)
        hessian = (
            features.T * (sample_weight * probability * (1 - probability)) @ features
        )
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return loss(weights), tuple(weights.tolist())
