"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The labelled sample is split into partitions small enough for one task. Each task runs the online learner (McMahan et
al., 2013) on its partition, and the weights are averaged. L1 regularization keeps the model sparse enough that scoring
needs only a broadcast and one pass over the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from daycast.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    run_start_mask,
    mix64,
    offsets_to_row_indices,
    release_memory,
    slice_ranges,
    build_translation_table,
)
from daycast.llm.labelled import sample_labelled_texts, sigmoid

TOXICITY_THRESHOLD = 0.5

_ALPHABET = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
# Prefix lengths for approximate stemming, so that a word's inflections share features.
STEM_BYTES = (4, 6, 8)
# Term frequency thresholds, each with its own weight: a word may be harmless once but abusive when repeated.
REPEATS = (1, 2, 3)
# A feature is a 64-bit hash whose lowest bit distinguishes word pairs from unigrams.
_PAIR = np.uint64(1)
_BIAS = 0
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters. ``max_rows`` caps the labelled sample, which also bounds the model size."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.001
    epochs: int = 6
    max_skip: int = 1
    pair_value: float = 0.3
    max_rows: int = 50_000
    bytes_per_task: int = 32 * 1024**2


@dataclass
class Vocabulary:
    """A sorted index of feature hashes used to vectorize texts."""

    features: np.ndarray
    max_skip: int

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted row indices and their coordinates, one per REPEATS threshold that a feature reaches."""
        matches = []
        for rows, features in extract_text_features(texts, self.max_skip):
            candidates = np.flatnonzero(self._sieve[_prefilter_buckets(features)])
            indices = np.minimum(
                np.searchsorted(self.features, features[candidates]),
                len(self.features) - 1,
            )
            matches.append(
                (rows[candidates] << 32 | indices)[
                    self.features[indices] == features[candidates]
                ]
            )
        packed_keys = np.sort(np.concatenate(matches))
        run_starts = np.flatnonzero(run_start_mask(packed_keys))
        run_indices, repeat_indices = np.nonzero(
            np.diff(run_starts, append=len(packed_keys))[:, None] >= REPEATS
        )
        packed_keys = packed_keys[run_starts[run_indices]]
        return packed_keys >> 32, packed_keys.astype(np.int32) * len(
            REPEATS
        ) + repeat_indices.astype(np.int32)

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_buckets(self.features)] = True
        return prefilter


@dataclass
class ToxicityModel:
    """A sparse logistic regression model. Texts with no known features, such as empty ones, get only the bias."""

    vocabulary: Vocabulary
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, indices = self.vocabulary.find(texts)
        return sigmoid(
            self.bias + np.bincount(rows, self._by_coordinate[indices], len(texts))
        )

    @cached_property
    def _by_coordinate(self) -> np.ndarray:
        return np.bincount(
            self.coordinates, self.weights, len(self.vocabulary.features) * len(REPEATS)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 0 or 1 in ``labels``.

    Null text is treated as empty, texts are deduplicated, and other columns are ignored. If there are no labelled
    texts, or no toxic ones, the model classifies everything as non-toxic.
    """
    sample_df = sample_labelled_texts(documents, labels, column, settings.max_rows)
    total_bytes = sample_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_partitions = max(1, math.ceil(total_bytes / settings.bytes_per_task))

    def fit(partition: pa.Table) -> pa.Table:
        weights_table = _fit_partition(partition, settings)
        release_memory()
        return weights_table

    averaged_weights = (
        sample_df.withColumn("order", xxhash64("text", "label"))
        .groupBy(pmod("order", lit(num_partitions)))
        .applyInArrow(fit, "feature long, repeat long, weight double")
        .groupBy("feature", "repeat")
        .agg((F.sum("weight") / num_partitions).alias("weight"))
        .toArrow()
    )
    return _build_model(averaged_weights, settings)


def extract_text_features(
    texts: pa.Array, max_skip: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes of unigrams, stems, bigrams, and skip-grams that skip up to ``max_skip`` words."""
    words = Words(texts, _ALPHABET)
    rows = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    yield rows, hashes & ~_PAIR
    for stem_length in STEM_BYTES:
        long_word_indices = np.flatnonzero(words.lengths > stem_length)
        yield rows[long_word_indices], mix64(
            words.prefixes(stem_length, long_word_indices) + GOLDEN_GAMMA
        ) & ~_PAIR
    for distance in range(1, max_skip + 2):
        same_row = rows[:-distance] == rows[distance:]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + np.uint64(distance)
        )
        yield rows[distance:][same_row], pair_hashes[same_row] | _PAIR


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit weights for ``settings.epochs`` epochs. Each example lists its coordinates in the shared ``feature_values``."""
    z_sums = np.zeros(len(feature_values))
    squared_gradient_sums = np.zeros(len(feature_values))

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for coordinates, label in zip(examples, labels):
            z, n, x = (
                z_sums[coordinates],
                squared_gradient_sums[coordinates],
                feature_values[coordinates],
            )
            weights = compute_weights(z, n)
            gradient = (sigmoid(weights @ x) - label) * x
            squared_gradient_sums[coordinates] = updated_n = n + gradient**2
            z_sums[coordinates] = (
                z
                + gradient
                - (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha * weights
            )
    return compute_weights(z_sums, squared_gradient_sums)


def _fit_partition(partition: pa.Table, settings: FtrlSettings) -> pa.Table:
    """Fit one partition of the sample and return its bias and non-zero weights.

    A text has thousands of features, but only a few indicate toxicity. To avoid overfitting to the rest, each
    feature is scaled by how far its toxic rate exceeds the base rate. Features that only indicate clean text get a
    value of zero, which also prevents evading the classifier by padding a text with harmless prose.
    """
    partition = partition.sort_by("order")
    labels = partition["label"].to_numpy()
    vocabulary = Vocabulary(
        _find_repeated_features(
            partition["text"].filter(labels == 1), settings.max_skip
        ),
        settings.max_skip,
    )
    bias_index = len(vocabulary.features) * len(REPEATS)
    examples, counts = [], np.zeros((2, bias_index + 1))
    for texts in _iter_text_slices(partition["text"]):
        rows, indices = vocabulary.find(texts)
        examples += np.split(indices, np.searchsorted(rows, np.arange(1, len(texts))))
    for indices, label in zip(examples, labels):
        counts[label, indices] += 1

    # Smooth the rate to discount rare features: leave out one toxic text and add four clean ones.
    excess_rate = (counts[1] - 1) / (counts.sum(axis=0) + 4) - labels.mean()
    features = np.append(np.repeat(vocabulary.features, len(REPEATS)), np.uint64(_BIAS))
    feature_values = (
        np.maximum(excess_rate, 0)
        / max(1 - labels.mean(), 1e-9)
        * np.where(features & _PAIR, settings.pair_value, 1)
    )
    feature_values[bias_index] = 1
    examples = [
        np.append(indices[feature_values[indices] > 0], bias_index)
        for indices in examples
    ]
    weights = fit_ftrl(examples, labels, feature_values, settings) * feature_values
    active_indices = np.flatnonzero((weights != 0) | (features == _BIAS))
    return pa.table(
        {
            "feature": features[active_indices].view(np.int64),
            "repeat": active_indices % len(REPEATS),
            "weight": weights[active_indices],
        }
    )


def _build_model(weights_table: pa.Table, settings: FtrlSettings) -> ToxicityModel:
    """Build a model from a table with the columns ``feature, repeat, weight``."""
    hashes, repeats, weights = (
        weights_table[name].to_numpy() for name in ("feature", "repeat", "weight")
    )
    is_feature = hashes != _BIAS
    features, indices = np.unique(
        hashes[is_feature].view(np.uint64), return_inverse=True
    )
    coordinates = indices * len(REPEATS) + repeats[is_feature]
    bias = weights[~is_feature].sum() if len(hashes) else -math.inf
    return ToxicityModel(
        Vocabulary(features, settings.max_skip), coordinates, weights[is_feature], bias
    )


def _find_repeated_features(texts: pa.ChunkedArray, max_skip: int) -> np.ndarray:
    """Return the sorted, distinct feature hashes that occur more than once."""
    feature_arrays = [
        features
        for batch in _iter_text_slices(texts)
        for _, features in extract_text_features(batch, max_skip)
    ]
    features = np.sort(np.concatenate([np.zeros(0, np.uint64), *feature_arrays]))
    duplicates = features[~run_start_mask(features)]
    return duplicates[run_start_mask(duplicates)]


def _iter_text_slices(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    return (
        chunk[start:stop]
        for chunk in texts.chunks
        for start, stop in slice_ranges(chunk)
    )


def _prefilter_buckets(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
