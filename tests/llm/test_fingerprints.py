"""Tests for closed syncmer properties, text fingerprints and shared passage detection."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.llm.fingerprints import (
    SyncmerSettings,
    find_closed_syncmers,
    extract_document_anchors,
    fingerprint_texts,
    fingerprint_similarity,
    find_shared_passages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, table

SMALL_SYNCMER_SETTINGS = SyncmerSettings(k=7, s=3)


def compute_smer_rank(smer):
    hash_value = 0
    for character in smer:
        hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
    return -hash_value


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abé🙂", max_size=40), min_size=1, max_size=4))
def test_closed_syncmers_are_kmers_with_minimal_smer_at_either_end(texts):
    offsets, positions, hashes = find_closed_syncmers(
        pa.array(texts), SMALL_SYNCMER_SETTINGS
    )
    kmers = []
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        padded = "\0" * 6 + text + "\0" * 6
        ranks = [
            compute_smer_rank(padded[pos : pos + 3]) for pos in range(len(padded) - 2)
        ]
        syncmer_starts = [
            pos
            for pos in range(len(padded) - 6)
            if min(ranks[pos : pos + 5]) in (ranks[pos], ranks[pos + 4])
        ]
        expected_starts = syncmer_starts if text else []
        assert (positions[start:stop] + 6).tolist() == expected_starts and bool(
            expected_starts
        ) == bool(text)
        assert np.diff(expected_starts).max(initial=0) <= 7 - 3
        kmers += [padded[pos : pos + 7] for pos in expected_starts]
    assert len(set(zip(kmers, hashes))) == len(set(kmers)) == len(set(hashes))


def test_fingerprint_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    rows = [
        (size, text, other_text[: len(text) - size] + text[:size])
        for size in (0, len(text) // 2, len(text))
    ]
    results = fingerprint_texts(
        table(spark, rows, size=int, text=str, moved=str), others=["moved"]
    ).collect()
    assert [row.near_moved for row in sorted(results)] == [
        0,
        pytest.approx(1 / 3, abs=0.03),
        1,
    ]
    assert all(
        fingerprint_similarity(row.fingerprint, row.moved_fingerprint) == row.near_moved
        for row in results
    )


def test_fingerprinting_edge_case_rows_preserves_other_columns(odd_documents):
    rows = fingerprint_texts(
        odd_documents.withColumn("original", odd_documents.text)
    ).collect()
    fingerprints = {(row.original or "", row.fingerprint) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.score for row in rows} == {"clash"}
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert (
        dict(fingerprints)[""] == ""
        and fingerprint_similarity("", "") == 1
        and fingerprint_similarity("", dict(fingerprints)["42 !?"]) == 0
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        fingerprint_texts(no_documents).collect()
        == extract_document_anchors(no_documents).collect()
        == []
    )


def test_moved_passages_are_located_in_both_texts(spark, odd_documents):
    first = generate_text("first", 60)
    second = generate_text("second", 90)
    left = f"{first} {generate_text(1, 50)} {second}"
    right = f"{generate_text(2, 20)} {second} {generate_text(3, 70)} {first} {generate_text(4, 9)}"
    documents_df = odd_documents.unionByName(
        make_documents_df(spark, [(20, left), (21, right)]), True
    )
    pairs_df = table(
        spark,
        [(20, 21), (20, 21), (20, 5), (1, 2), (None, 20), (20, 99)],
        left_id=int,
        right_id=int,
    )
    matches = sorted(find_shared_passages(documents_df, pairs_df).collect())
    assert [row[:2] for row in matches] == [(20, 21)] * 2
    for row, passage in zip(matches, (first, second)):
        matched_text = left[row.left_start :][: row.length]
        assert (
            matched_text == right[row.right_start :][: row.length]
            and matched_text.strip() in passage
        )
        assert row.length >= len(passage) - 2 * 24
