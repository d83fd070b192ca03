"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its documents as it streams them and keeps a fixed number of windows (bins) open, so memory usage
is independent of input size. Only the windows still open at the end of a task are shuffled and merged.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daycast.llm.arrays import rebatch_by_size
from daycast.llm.frames import broadcast_model, stored, select_texts
from daycast.llm.tokenizing import TOKEN_DTYPE, ByteTokenizer

TOKENIZE_BYTES = 2 * 1024**2
WINDOWS_PER_BATCH = 256
# Number of packing tasks whose open windows are combined by one merge task.
MERGE_FAN_IN = 8

_INTEGER_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("ids", pa.binary()),
        ("state", pa.string()),
    ]
)
# A sequence ID holds the partition ID in its high bits and a per-task counter in this many low bits.
_COUNTER_BITS = 32


@dataclass(frozen=True)
class PackSettings:
    """Configuration for sequence packing.

    ``max_padding`` is the most unused space allowed in an evicted window. A larger gap is filled with a prefix of
    the document that did not fit. A value of 0 wastes no space, while a value of ``length`` never splits a document
    that fits in one sequence.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Cannot pack with {self}")


class Piece(NamedTuple):
    """A contiguous span of a document's token IDs, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, num_tokens: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``num_tokens`` tokens and the remainder."""
        return self._replace(ids=self.ids[:num_tokens]), self._replace(
            start=self.start + num_tokens, ids=self.ids[num_tokens:]
        )


@dataclass
class OpenWindows:
    """Partially filled windows, stored as ``(free_space, pieces)`` in ascending order of free space."""

    settings: PackSettings
    limit: int
    windows: list[tuple[int, list[Piece]]] = field(default_factory=list)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece of any length and yield the windows closed as a result."""
        sequence_length = self.settings.length
        while len(piece.ids) > sequence_length:
            full_piece, piece = piece.split(sequence_length)
            yield [full_piece]
        if self._best_fit(piece) == self.limit:
            free_space, pieces = self.windows.pop(0)
            if free_space > self.settings.max_padding:
                prefix, piece = piece.split(free_space)
                pieces.append(prefix)
            yield pieces

        index = self._best_fit(piece)
        free_space, pieces = (
            self.windows.pop(index)
            if index < len(self.windows)
            else (sequence_length, [])
        )
        # Copy the IDs so that the view does not keep the whole batch in memory.
        pieces.append(piece._replace(ids=piece.ids.copy()))
        if free_space == len(piece.ids):
            yield pieces
        else:
            bisect.insort(
                self.windows,
                (free_space - len(piece.ids), pieces),
                key=lambda window: window[0],
            )

    def leftovers(self) -> list[list[Piece]]:
        """Return the pieces of each window that is still open."""
        return [pieces for _, pieces in self.windows]

    def _best_fit(self, piece: Piece) -> int:
        return bisect.bisect_left(
            self.windows, len(piece.ids), key=lambda window: window[0]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackSettings = PackSettings(),
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``settings.end_id`` to each, and pack the tokens into sequences.

    Returns one row per piece: its ``sequence_id``, ``offset`` within the sequence, ``doc_id``, ``start`` within the
    document, ``length``, the document's token count ``doc_tokens``, and its ``ids`` as little-endian uint32 values.
    Each token belongs to exactly one piece. Which pieces share a sequence depends on the input partitioning.

    Null and empty texts produce only the end token, and long texts span as many sequences as needed. Rows with a null
    or duplicate ``doc_id`` are packed normally, extra columns are ignored, and empty input produces no rows. Best-fit
    ties go to the least recently updated window.
    """
    tokenizer = broadcast_model(documents.sparkSession, ByteTokenizer(tokenizer_path))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in rebatch_by_size(batches, size=TOKENIZE_BYTES):
            ids, offsets = tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], settings.end_id)
            offsets = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield Piece(doc_id, 0, stop - start, ids[start:stop])

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = itertools.count(TaskContext.get().partitionId() << _COUNTER_BITS)
        windows = OpenWindows(settings, settings.open_windows)
        yield from _windows_to_batches(
            (
                closed
                for piece in tokenize_batches(batches)
                for closed in windows.add(piece)
            ),
            sequence_ids,
            "closed",
        )
        yield from _windows_to_batches(windows.leftovers(), sequence_ids, "open")

    def merge_windows(table: pa.Table) -> pa.Table:
        return _repack_open_windows(table, settings)

    # Write to storage so both branches below read the same task attempt, even if an executor is lost in between.
    packed_df = stored(
        select_texts(documents).mapInArrow(
            pack_partition, from_arrow_schema(_PIECE_SCHEMA)
        )
    )
    merge_key = floor(shiftright("sequence_id", _COUNTER_BITS) / MERGE_FAN_IN)
    merged_df = (
        packed_df.where(col("state") == "open")
        .groupBy(merge_key)
        .applyInArrow(merge_windows, packed_df.schema)
    )
    return (
        packed_df.where(col("state") == "closed").unionByName(merged_df).drop("state")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with unpadded ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _repack_open_windows(table: pa.Table, settings: PackSettings) -> pa.Table:
    """Repack open windows using best-fit decreasing, or return the input if that would not save a sequence."""
    rows = table.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    ).to_pylist()
    pieces = [
        Piece(
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            np.frombuffer(row["ids"], TOKEN_DTYPE),
        )
        for row in rows
    ]
    windows = OpenWindows(settings, len(pieces))
    repacked = [
        closed for piece in pieces for closed in windows.add(piece)
    ] + windows.leftovers()
    sequence_ids = sorted({row["sequence_id"] for row in rows})
    return (
        pa.Table.from_batches(
            _windows_to_batches(repacked, iter(sequence_ids), "closed")
        )
        if len(repacked) < len(sequence_ids)
        else table
    )


def _windows_to_batches(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int], state: str
) -> Iterator[pa.RecordBatch]:
    for window_batch in itertools.batched(windows, WINDOWS_PER_BATCH):
        rows = []
        for pieces, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for doc_id, start, doc_tokens, ids in pieces:
                rows.append(
                    (
                        sequence_id,
                        offset,
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        ids.tobytes(),
                        state,
                    )
                )
                offset += len(ids)
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
        )
