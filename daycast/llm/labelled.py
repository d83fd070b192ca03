"""Shared text classifier utilities: fold assignment, training data sampling and batch scoring."""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, lit, pmod, xxhash64

from daycast.llm.arrays import slice_ranges
from daycast.llm.frames import broadcast_model, null_to_empty, select_texts
from daycast.session import materialize


class TextClassifier(Protocol):
    """A binary text classifier that is small enough to broadcast."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by id hash and return the distinct ``text, label`` pairs.

    Labels other than 0 and 1, and labels with no matching document, are dropped. Texts are deduplicated so that a
    heavily duplicated one cannot dominate training; a text with conflicting labels appears once per label.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_rows + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id", "label").limit(max_rows)
    return materialize(
        select_texts(documents)
        .join(broadcast(sample), "doc_id")
        .select("text", "label")
        .distinct()
    )


def text_score(
    spark: SparkSession, classifier: TextClassifier, text_col: str = "text"
) -> Column:
    """Return a column with the classifier's probability for the full text in ``text_col``, treating null as empty.

    The expression can score or filter any DataFrame without a shuffle and depends on no other column.
    """
    model_broadcast = broadcast_model(spark, classifier)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slice_scores = (
            model_broadcast.value.probabilities(texts[start:stop])
            for start, stop in slice_ranges(texts)
        )
        return pa.array(np.concatenate([np.zeros(0), *slice_scores]))

    return score(null_to_empty(text_col))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
