"""A compression-based quality classifier: a text is assigned to the class whose zstandard dictionary compresses it best.

A labelled sample is split into three folds. For each fold, one dictionary is trained on the good text and one on the
bad text of the other two. Out-of-fold differences in compressed size are then calibrated to probabilities with a
logistic curve. New text is scored by averaging over the three dictionary pairs.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from daycast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_utf8_buffer,
)
from daycast.llm.labelled import sample_labelled_texts, sigmoid

QUALITY_THRESHOLD = 0.7
FOLDS = 3

# Platt scaling converges in far fewer steps; a small ridge penalty keeps the coefficients finite on separable data.
NEWTON_STEPS = 50
RIDGE = 1e-6
# Floating-point sums are order-dependent, so sort to make the result independent of partitioning.
_SORT_KEYS = [(name, "ascending") for name in ("saved", "size", "label")]


@dataclass(frozen=True)
class CompressionSettings:
    """Training configuration. ``max_rows`` caps the labelled rows and ``max_pieces`` the chunks per dictionary.

    A compressor soon relies more on the preceding text than on its dictionary, so texts are compressed in chunks of
    ``piece_bytes`` to weight all parts equally. Very short texts compress the same with any dictionary, so scores
    are smoothed with a prior equivalent to ``prior_bytes`` of typical text.
    """

    dictionary_bytes: int = 96 * 1024
    level: int = 3
    piece_bytes: int = 1024
    prior_bytes: int = 16
    max_rows: int = 8_000
    max_pieces: int = 8_000


@dataclass
class QualityModel:
    """A fitted model: per-fold (bad, good) dictionaries, the median saving per byte, and calibration coefficients."""

    settings: CompressionSettings
    dictionaries: list[tuple[bytes, bytes]]
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = np.inf

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is good. Empty texts get the score of a typical text."""
        bytes_saved, sizes = self.savings(texts)
        return sigmoid(
            self.slope * self.normalised(bytes_saved.mean(axis=0), sizes)
            + self.intercept
        )

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the good dictionary saves over the bad one per fold and text, and each text's byte size."""
        data, offsets = to_utf8_buffer(texts)
        data, chunk_size, sizes = (
            memoryview(data),
            self.settings.piece_bytes,
            np.diff(offsets),
        )
        spans = itertools.pairwise(offsets.tolist())
        chunks = [
            data[pos : min(pos + chunk_size, stop)]
            for start, stop in spans
            for pos in range(start, stop, chunk_size)
        ]
        row_indices = offsets_to_row_indices(
            lengths_to_offsets(-(-sizes // chunk_size))
        )

        def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            compress = zstandard.ZstdCompressor(
                self.settings.level, zstd_dict, write_dict_id=False
            ).compress
            return np.bincount(
                row_indices, [len(compress(chunk)) for chunk in chunks], len(sizes)
            )

        return (
            np.array(
                [
                    compute_compressed_sizes(bad) - compute_compressed_sizes(good)
                    for bad, good in self.dictionaries
                ],
                np.int64,
            ),
            sizes,
        )

    def normalised(self, bytes_saved: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the saving per byte of text, smoothed towards ``typical_saving``."""
        prior_bytes = self.settings.prior_bytes
        return (bytes_saved + prior_bytes * self.typical_saving) / np.maximum(
            sizes + prior_bytes, 1
        )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    settings: CompressionSettings = CompressionSettings(),
) -> QualityModel:
    """Train a quality model on the documents labelled 0 or 1 in ``labels``.

    Null text is treated as empty, texts are deduplicated, and extra columns are ignored. A class with little text
    uses the raw text as its dictionary. With no calibration data, the model classifies everything as good; with
    only one class, it returns a constant score in favour of that class.
    """
    sample_df = sample_labelled_texts(documents, labels, column, settings.max_rows)
    sample_df = sample_df.withColumn("fold", pmod(xxhash64("text"), lit(FOLDS)))
    chunks_by_class = [
        _sample_pieces(sample_df.filter(col("label") == label), settings)
        for label in (0, 1)
    ]
    model = QualityModel(
        settings,
        [_train_dictionaries(chunks_by_class, fold, settings) for fold in range(FOLDS)],
    )

    @arrow_udf("saved long, size long")
    def compute_out_of_fold_savings(texts: pa.Array, folds: pa.Array) -> pa.Array:
        savings_by_fold, text_sizes = model.savings(texts)
        return pa.StructArray.from_arrays(
            [np.choose(folds.to_numpy(), savings_by_fold), text_sizes],
            ["saved", "size"],
        )

    savings_df = sample_df.select(
        compute_out_of_fold_savings("text", "fold").alias("bytes"), "label"
    ).select("bytes.*", "label")
    bytes_saved, sizes, true_labels = (
        values.to_numpy() for values in savings_df.toArrow().sort_by(_SORT_KEYS).columns
    )
    if not len(true_labels):
        return model
    model_with_prior = replace(
        model, typical_saving=float(np.median(bytes_saved / np.maximum(sizes, 1)))
    )
    slope, intercept = fit_platt_scaling(
        model_with_prior.normalised(bytes_saved, sizes), true_labels
    )
    return replace(model_with_prior, slope=slope, intercept=intercept)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a maximum-likelihood logistic fit with label smoothing (Platt, 1999)."""
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    features, weights = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + RIDGE / 2 * candidate @ candidate
        )

    for _ in range(NEWTON_STEPS):
        predictions = sigmoid(features @ weights)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (predictions - targets) + RIDGE * weights
        )
        weights = min(
            (weights - step / 4**num_backtracks for num_backtracks in range(8)),
            key=compute_loss,
        )
    return float(weights[0]), float(weights[1])


def _sample_pieces(sample: DataFrame, settings: CompressionSettings) -> pa.Table:
    """Sample up to ``settings.max_pieces`` chunks from across the texts, as ``piece, fold`` rows."""
    data = col("data")
    chunk_size = settings.piece_bytes
    chunks = transform(
        sequence(lit(1), length(data), lit(chunk_size)),
        lambda start: substring(data, start, chunk_size),
    )
    return (
        sample.select(col("text").cast("binary").alias("data"), "fold")
        .filter(length(data) > 0)
        .select(explode(chunks).alias("piece"), "fold")
        .orderBy(xxhash64("piece", "fold"))
        .limit(settings.max_pieces)
        .toArrow()
    )


def _train_dictionaries(
    chunks_by_class: list[pa.Table], holdout_fold: int, settings: CompressionSettings
) -> tuple[bytes, bytes]:
    """Train the (bad, good) dictionaries on the chunks outside ``holdout_fold``.

    Lines that occur in both classes, such as licence text, are excluded. Otherwise they would end up in one
    dictionary by chance and dominate the score of any short text that contains them.
    """
    train_chunks = (
        table["piece"].filter(table["fold"].to_numpy() != holdout_fold).to_pylist()
        for table in chunks_by_class
    )
    bad_lines, good_lines = (
        [chunk.split(b"\n") for chunk in chunks] for chunks in train_chunks
    )
    shared_lines = set(itertools.chain(*bad_lines)).intersection(
        itertools.chain(*good_lines)
    )

    def build_dictionary(lines_by_chunk: list[list[bytes]]) -> bytes:
        samples = [
            b"\n".join(line for line in lines if line not in shared_lines)
            for lines in lines_by_chunk
        ]
        if sum(map(len, samples)) <= settings.dictionary_bytes:
            return b"".join(samples)
        # Fixing k and d skips the trainer's parameter search.
        return zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=200, d=8, level=settings.level
        ).as_bytes()

    return build_dictionary(bad_lines), build_dictionary(good_lines)
