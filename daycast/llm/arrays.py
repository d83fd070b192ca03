"""NumPy helpers with which a task works on many texts at once.

Values of several rows lie in one flat array; ``bounds[i]:bounds[i + 1]`` is the stretch that belongs to row ``i``.
"""

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times as large as their text, so this keeps a task's memory small.
SLICE_BYTES = 1 << 19

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's whole rows in batches with about ``size`` bytes in ``column``. At the end its memory is released."""
    # Sharing NumPy's allocator spares a worker the 40 MB that Arrow's own one keeps in reserve.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for start, stop in slice_ranges(batch[column], size):
            yield batch.slice(start, stop - start)
        del batch
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task, and would hold on to it while idle."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_ranges(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive, non-empty ranges of rows with about ``size`` bytes each."""
    return ranges_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """``slice_ranges`` for rows whose bytes are known."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(lengths + 64) // size)).tolist()
    return zip(starts, [*starts[1:], len(lengths)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the bounds of each. Null is empty."""
    _, offsets, data = (whole := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(whole) + 1, whole.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, with ``gap`` zeros around each, and where each text starts. Null is empty."""
    strings = [text or "" for text in texts.to_pylist()]
    points = np.frombuffer(
        ("\0" * gap).join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets([len(text) + gap for text in strings]) + gap


def lengths_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """The bounds of consecutive stretches with these lengths."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For every value, the row it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]`` on, for every ``i``."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them; the first does."""
    return np.concatenate(
        (np.ones(min(len(values), 1), bool), values[1:] != values[:-1])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers: the output function of the SplitMix64 generator."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def build_translation_table(separators: bytes) -> bytes:
    """A byte translation for ``Words`` that lower-cases A-Z and turns the separators into blanks."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


class Words:
    """The words of some texts: the runs of bytes that an alphabet does not turn into blanks."""

    def __init__(self, texts: pa.Array, alphabet: bytes):
        data, text_bounds = to_utf8_buffer(texts)
        parts = [
            data[start:stop] for start, stop in zip(text_bounds[:-1], text_bounds[1:])
        ]
        joined = b" ".join([b"", *parts, b" " * 8]).translate(alphabet)
        edges = np.flatnonzero(
            run_start_mask(np.frombuffer(joined, np.uint8) != ord(" "))
        )[1:]
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(
            self.starts, text_bounds + np.arange(len(text_bounds))
        )
        self._eight_bytes = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def prefixes(
        self, size: int, words: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """The first ``size`` bytes, at most eight, of some or all words as numbers."""
        return (
            self._eight_bytes[self.starts[words]]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[words], size)]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every whole word, made of its blocks of eight bytes."""
        hashes = mix64(self.prefixes(8)) + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long] - 1) // 8
        word = np.repeat(long, counts)
        skipped = ranges(1, counts) * 8
        blocks = self._eight_bytes[self.starts[word] + skipped]
        blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - skipped, 8)]
        np.add.at(hashes, word, mix64(mix64(blocks) + skipped.view(np.uint64)))
        return mix64(hashes)
