"""Byte-level BPE tokenization of large batches of text."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from daycast.llm.arrays import to_utf8_buffer

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")
# Cache limit per Python worker for pieces and their token IDs. There is no eviction: frequent pieces are seen first.
MAX_CACHE_BYTES = 32 * 1024**2
PIECES_PER_CALL = 1024


class ByteTokenizer:
    """A wrapper around a ``tokenizers`` byte-level BPE tokenizer that encodes each distinct word only once.

    The tokenizer file is read at construction, so executors do not need a copy. Broadcast the instance so that
    each Python worker reuses the parsed vocabulary and the word cache across tasks.
    """

    def __init__(self, path: str | None = None):
        """Load the tokenizer from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if tokenizer.normalizer or not splits_words or pre_tokenizer.add_prefix_space:
            raise ValueError(
                "The tokenizer must be a byte-level BPE that leaves the text as it is"
            )
        self.special_strings = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. Nulls are treated as empty; no special tokens are added."""
        data, text_offsets = to_utf8_buffer(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs for an array of distinct pieces, calling the tokenizer only for cache misses."""
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )

        id_arrays = [self._known_ids]
        for start in range(0, len(cache_misses), PIECES_PER_CALL):
            batch = cache_misses.slice(start, PIECES_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        ids = pa.concat_arrays(id_arrays)
        if self._known.nbytes + cache_misses.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets where the text can be split without changing its tokenization.

    Splits occur before whitespace that follows a visible character, before a space that precedes one, and before a
    comma or period that follows a letter. Only ASCII characters are treated as visible or as letters.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    split_mask[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    split_mask[:-2] |= is_space[:-1] & is_visible[1:]
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)
