"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a substring of ``k`` characters) is an anchor if its first or last s-mer has the minimum hash among its
s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors wherever it appears, and any
``2k - s`` consecutive characters contain an anchor.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    length,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from daycast.llm.arrays import (
    run_start_mask,
    to_code_points,
    mix64,
    offsets_to_row_indices,
    rebatch_by_size,
)
from daycast.llm.frames import null_to_empty, select_texts

CHARACTERS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SyncmerSettings:
    """The k-mer (anchor) and s-mer lengths. About 2 in every ``k - s + 1`` positions are anchors."""

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")


class Anchors(NamedTuple):
    """The anchors in a batch of texts: per-text offsets, start positions in code points, and 64-bit hashes."""

    bounds: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def find_closed_syncmers(
    texts: pa.Array, settings: SyncmerSettings = SyncmerSettings()
) -> Anchors:
    """Return the anchors of each text, ordered by position.

    Texts are padded at both ends so that even a single character has anchors. Anchors that start in the padding have
    negative positions. A k-mer is also an anchor if its first or last s-mer ties for the minimum hash.
    """
    k, s = settings.k, settings.s
    code_points, text_starts = to_code_points(texts, gap=k - 1)
    smer_hashes = np.zeros(len(code_points) - s + 1, np.uint32)
    for offset in range(s):
        smer_hashes += code_points[offset : offset + len(smer_hashes)]
        smer_hashes *= np.uint32(0x9E3779B1)
    # Padding-only s-mers hash to 0, so invert the hashes to keep them from being selected as the minimum.
    smer_hashes = ~smer_hashes

    min_hashes, window_size = smer_hashes, 1
    while window_size < k - s + 1:
        step = min(window_size, k - s + 1 - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    anchor_starts = np.flatnonzero(
        (min_hashes == smer_hashes[: len(min_hashes)])
        | (min_hashes == smer_hashes[k - s :])
    )
    anchor_starts = anchor_starts[~min_hashes[anchor_starts] != 0]

    hashes = np.zeros(len(anchor_starts), np.uint64)
    for offset in (*range(0, k - s, s), k - s):
        hashes = mix64(hashes + smer_hashes[anchor_starts + offset])
    row_offsets = np.searchsorted(anchor_starts, text_starts - (k - 1))
    return Anchors(
        row_offsets,
        anchor_starts - text_starts[offsets_to_row_indices(row_offsets)],
        hashes,
    )


def fingerprint_texts(
    df: DataFrame,
    text_column: str = "text",
    others: Sequence[str] = (),
    settings: SyncmerSettings = SyncmerSettings(),
) -> DataFrame:
    """Replace ``text_column`` with its ``fingerprint`` and compare it with the text columns in ``others``.

    A fingerprint is the base64 encoding of the sorted, distinct 32-bit hashes of all anchors in a text, so identical
    texts have identical fingerprints. Each column ``c`` in ``others`` is replaced with ``c_fingerprint`` and
    ``near_c``, the Jaccard similarity of the two anchor sets.

    Null text is treated as empty. Its fingerprint is the empty string, with similarity 1 to itself and 0 to anything
    else. All rows are kept, and the remaining columns pass through unless their names collide with a new column.
    """
    new_columns = {"fingerprint": "string"}
    for other in others:
        new_columns |= {f"{other}_fingerprint": "string", f"near_{other}": "double"}
    excluded_names = {name.lower() for name in (text_column, *others, *new_columns)}
    schema = StructType(
        [field for field in df.schema if field.name.lower() not in excluded_names]
    )
    passthrough_columns = schema.fieldNames()
    for name, data_type in new_columns.items():
        schema.add(name, data_type)

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, text_column, CHARACTERS_PER_BATCH):
            text_sets = _build_anchor_sets(batch[text_column], settings)
            columns = [
                *batch.columns[: len(passthrough_columns)],
                _encode_fingerprints(text_sets),
            ]
            for name in others:
                other_sets = _build_anchor_sets(batch[name], settings)
                columns += [
                    _encode_fingerprints(other_sets),
                    pa.array(map(_jaccard, text_sets, other_sets), pa.float64()),
                ]
            yield pa.record_batch(columns, [*passthrough_columns, *new_columns])

    text_exprs = (null_to_empty(name).alias(name) for name in (text_column, *others))
    return df.select(
        *(f"`{name}`" for name in passthrough_columns), *text_exprs
    ).mapInArrow(fingerprint_partition, schema)


def fingerprint_similarity(fingerprint: str, other: str) -> float:
    """Return the Jaccard similarity of two base64-encoded fingerprints."""
    return _jaccard(
        *(
            np.frombuffer(base64.b64decode(encoded), "<u4")
            for encoded in (fingerprint, other)
        )
    )


def extract_document_anchors(
    documents_df: DataFrame, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Return ``doc_id, position, anchor`` for every anchor in the ``doc_id, text`` rows. Null text has no anchors."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, size=CHARACTERS_PER_BATCH):
            offsets, positions, hashes = find_closed_syncmers(batch["text"], settings)
            columns = [
                batch["doc_id"].take(offsets_to_row_indices(offsets)),
                positions,
                hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, ["doc_id", "position", "anchor"])

    return select_texts(documents_df).mapInArrow(
        extract_anchors, "doc_id long, position long, anchor long"
    )


def find_shared_passages(
    documents_df: DataFrame,
    pairs_df: DataFrame,
    min_anchors: int = 3,
    settings: SyncmerSettings = SyncmerSettings(),
) -> DataFrame:
    """Find the passages shared by each document pair in ``pairs_df`` (``left_id, right_id``).

    A passage is a contiguous chain of at least ``min_anchors`` anchors with the same relative offset between the two
    texts. Returns ``left_id, right_id, left_start, right_start, length, anchors``, with positions and lengths in code
    points. The actual passage may extend up to ``k - s`` further at either end. The n-th occurrence of an anchor in
    one text is matched only with its n-th occurrence in the other, which avoids a join explosion on repetitive texts.
    Null and unknown IDs produce no rows.
    """
    pairs_df = pairs_df.select("left_id", "right_id").distinct()
    doc_ids_df = pairs_df.select(explode(array("left_id", "right_id")).alias("doc_id"))
    texts_df = select_texts(documents_df).join(doc_ids_df, "doc_id", "semi").distinct()
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "anchor").orderBy("position")
    )
    anchors_df = extract_document_anchors(texts_df, settings).withColumn(
        "occurrence", occurrence
    )
    left_df, right_df = (
        anchors_df.withColumnsRenamed({"doc_id": f"{side}_id", "position": side})
        for side in ("left", "right")
    )
    lengths_df = texts_df.groupBy(col("doc_id").alias("left_id")).agg(
        F.max(length("text")).alias("size")
    )

    alignment_keys = ["left_id", "right_id", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("left")
    start = greatest("first", lit(0))
    return (
        pairs_df.join(left_df, "left_id")
        .join(right_df, ["right_id", "anchor", "occurrence"])
        .withColumn("shift", col("right") - col("left"))
        .withColumn("breaks", col("left") - lag("left").over(window) > settings.k)
        .withColumn("chain", count_if("breaks").over(window))
        .groupBy(*alignment_keys, "chain")
        .agg(
            F.min("left").alias("first"),
            F.max("left").alias("last"),
            count("*").alias("anchors"),
        )
        .filter(col("anchors") >= min_anchors)
        .join(lengths_df, "left_id")
        .select(
            "left_id",
            "right_id",
            start.alias("left_start"),
            (start + col("shift")).alias("right_start"),
            (least(col("last") + settings.k, "size") - start).alias("length"),
            "anchors",
        )
    )


def _build_anchor_sets(texts: pa.Array, settings: SyncmerSettings) -> list[np.ndarray]:
    offsets, _, hashes = find_closed_syncmers(texts, settings)
    packed_keys = np.sort(
        offsets_to_row_indices(offsets) << 32 | (hashes >> np.uint64(32)).view(np.int64)
    )
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return np.split(
        packed_keys.astype("<u4"),
        np.searchsorted(packed_keys, np.arange(1, len(texts)) << 32),
    )


def _encode_fingerprints(anchor_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(base64.b64encode, anchor_sets), pa.string())


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    union_size = np.count_nonzero(
        run_start_mask(np.sort(np.concatenate((left, right))))
    )
    return (len(left) + len(right) - union_size) / union_size if union_size else 1.0
