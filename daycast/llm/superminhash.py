"""Vectorized word shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

import numpy as np
import pyarrow as pa

from daycast.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    offsets_to_row_indices,
    build_translation_table,
)

ELEMENTS_PER_BATCH = 1 << 14

_ALPHABET = build_translation_table(b"\t\n\v\f\r")
_EMPTY = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    words = Words(texts, _ALPHABET)
    word_counts = np.diff(words.bounds)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    shingles = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded_hashes[offset : offset + len(shingles)])
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(
            lengths_to_offsets(word_counts + width - 1), shingle_counts
        )
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def compute_signatures(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Compute ``num_hashes`` values per set; two sets match in a slot with probability equal to their Jaccard similarity."""
    # Batch sets of similar size together, since they finish at about the same rank.
    set_sizes = np.array([len(elements) for elements in sets])
    size_order = np.argsort(set_sizes)
    batch_starts = np.flatnonzero(
        run_start_mask(
            np.cumsum(set_sizes[size_order] + num_hashes // 8) // ELEMENTS_PER_BATCH
        )
    )
    signatures = np.empty((len(sets), num_hashes), np.uint64)
    for batch_indices in np.split(size_order, batch_starts[1:]):
        signatures[batch_indices] = _compute_signature_batch(
            [sets[index] for index in batch_indices], num_hashes, seed
        )
    return signatures


def _compute_signature_batch(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Compute the signatures for one batch of sets.

    Each element generates its own Fisher-Yates permutation of the signature slots. Its candidate value for the slot
    at rank ``j`` is ``j`` plus a random fraction, and each slot keeps the minimum. All elements are processed
    together, one rank at a time. A set stops early once all its slots are filled, since later ranks cannot lower them.
    """
    signatures = np.full((len(sets), num_hashes), _EMPTY)
    set_indices = offsets_to_row_indices(
        lengths_to_offsets([len(elements) for elements in sets])
    )
    rng_state = mix64(np.concatenate(sets) + np.uint64(seed))
    for rank in range(num_hashes):
        rng_state += GOLDEN_GAMMA
        random_bits = mix64(rng_state)
        slots = swap_indices = (
            (random_bits >> _HALF_BITS) * np.uint64(num_hashes - rank) >> _HALF_BITS
        ).view(np.int64) + rank
        if rank:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * num_hashes + slots,
            (random_bits & _LOW_HALF_MASK) | np.uint64(rank << 32),
        )
        active_indices = np.flatnonzero((signatures.max(axis=1) == _EMPTY)[set_indices])
        if not len(active_indices):
            break
        set_indices = set_indices[active_indices]
        rng_state = rng_state[active_indices]
        if rank:
            row_offsets = row_offsets[active_indices]
        else:
            # Large sets finish after the first rank, so only elements of small sets need a permutation.
            permutations = np.tile(
                np.arange(num_hashes, dtype=np.min_scalar_type(num_hashes - 1)),
                len(active_indices),
            )
            row_offsets = np.arange(len(active_indices)) * num_hashes
            permutations[row_offsets + swap_indices[active_indices]] = 0
    return signatures


def choose_band_width(similarity: float, num_hashes: int, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``, or 1."""
    valid_widths = (
        width
        for width in range(1, num_hashes + 1)
        if (1 - similarity**width) ** (num_hashes // width) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` signature slots to a 64-bit key. Each band uses a different seed."""
    num_bands = signatures.shape[1] // width
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA,
        (len(signatures), 1),
    )
    for offset in range(width):
        keys = mix64(keys + signatures[:, offset : num_bands * width : width])
    return keys.view(np.int64)
