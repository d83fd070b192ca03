"""Tests that tokenization and sequence packing emit each token from the reference tokenizer exactly once."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daycast.llm import jobs
from daycast.llm.frames import read_table
from daycast.llm.packing import (
    OpenWindows,
    PackSettings,
    Piece,
    assemble_sequences,
    pack_documents,
)
from daycast.llm.tokenizing import DEFAULT_FILE, TOKEN_DTYPE, ByteTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

FRAGMENTS = [
    "a",
    "Z",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "é",
    "🙂",
    ".",
    ",",
    "'s",
    "'",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer()


def pack_into_windows(lengths, **options):
    windows = OpenWindows(PackSettings(length=10, **options), limit=2)
    closed_windows = [
        window
        for n, size in enumerate(lengths)
        for window in windows.add(Piece(n, 0, size, np.zeros(size)))
    ]
    return [
        [[len(piece.ids) for piece in window] for window in group]
        for group in (closed_windows, windows.leftovers())
    ]


def sequence_lengths(pieces):
    length_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, plain_ids, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))
    assert tokenizer.decode(token_ids) == "".join(text or "" for text in texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packing_uses_best_fit_and_evicts_fullest_window():
    assert pack_into_windows([5, 7, 2]) == [[], [[7, 2], [5]]]
    assert pack_into_windows([5, 7, 2, 6, 5]) == [[[7, 2], [5, 5]], [[6]]]
    assert pack_into_windows([23, 10]) == [[[10], [10], [10]], [[3]]]


def test_gap_above_max_padding_is_filled_before_eviction():
    assert pack_into_windows([6, 7, 5], max_padding=3) == [[[7]], [[6], [5]]]
    assert pack_into_windows([6, 7, 5], max_padding=2) == [[[7, 3]], [[6, 2]]]


def test_partial_windows_are_merged_across_partitions(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, [(n, "one two three") for n in range(6)]).repartition(
            6
        )
    )
    [sequence] = assemble_sequences(pieces_df).collect()
    assert (sorted(sequence.doc_ids), sequence.offsets) == (
        list(range(6)),
        list(range(0, 24, 4)),
    )
    assert np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist() == [505, 734, 1115, 1] * 6


def test_packing_edge_case_rows_preserves_all_tokens(odd_documents, plain_ids):
    pieces = pack_documents(
        odd_documents, settings=PackSettings(length=64, open_windows=2, max_padding=0)
    ).collect()
    assert max(sequence_lengths(pieces)) == 64
    packed_tokens = (
        (p.doc_id, *pair)
        for p in pieces
        for pair in enumerate(np.frombuffer(p.ids, TOKEN_DTYPE).tolist(), p.start)
    )
    assert Counter(packed_tokens) == Counter(
        (n, *pair)
        for n, text in EDGE_CASE_ROWS
        for pair in enumerate([*plain_ids(text), 1])
    )


def test_empty_input_returns_no_pieces(no_documents):
    assert pack_documents(no_documents).collect() == []


def test_open_windows_never_exceed_their_limit():
    rng = random.Random(0)
    windows = OpenWindows(PackSettings(), limit=4)
    for size in (rng.randint(1, 3000) for _ in range(500)):
        for window in windows.add(Piece(0, 0, size, np.zeros(size))):
            assert 2048 - 16 <= sum(len(piece.ids) for piece in window) <= 2048
        assert len(windows.leftovers()) <= 4


def test_manifest_covers_all_documents_with_low_padding(spark, sample_dir, plain_ids):
    tokens_by_doc = {
        row.doc_id: [*plain_ids(row.text), 1]
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    pieces = jobs.packing_manifest(spark, sample_dir).collect()
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], TOKEN_DTYPE)
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
