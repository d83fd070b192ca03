"""Tests for SuperMinHash signatures, connected components and near-duplicate groups against brute-force references."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from daycast.llm import jobs, jobs_sql, near_duplicates
from daycast.llm.arrays import GOLDEN_GAMMA, mix64
from daycast.llm.components import connected_components
from daycast.llm.near_duplicates import (
    DedupSettings,
    find_near_duplicate_groups,
    pairwise_intersection_sizes,
)
from daycast.llm.superminhash import (
    choose_band_width,
    build_shingle_sets,
    compute_signatures,
)
from tests.comparing import collect_sorted_tuples, assert_same_rows, run_sql
from tests.llm.corpus import make_documents_df, generate_text, table


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + 5])
        for pos in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_signature(elements, size):
    """Compute a SuperMinHash signature without early stopping."""
    signature = [float("inf")] * size
    for state in mix64(elements):
        permutation = list(range(size))
        for rank, random_bits in enumerate(
            mix64(
                state + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits & 0xFFFFFFFF
            )
    return signature


def test_hashed_shingle_overlap_matches_word_shingle_overlap():
    long_word = "abcdefgh" * 3
    texts = [
        None,
        " ",
        "a",
        "A\x0ba",
        "a a a a a",
        "a a a a a a",
        "É b",
        "é b",
        "a\xa0b",
        "a\0",
        generate_text(1, 5000),
    ]
    texts += [
        generate_text(1, 4000).upper(),
        long_word + "x",
        long_word + "y",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    assert [len(hashes) for hashes in shingle_sets] == [
        len(shingles(text)) for text in texts
    ]
    intersection_sizes = pairwise_intersection_sizes(shingle_sets)
    for i, j in itertools.permutations(range(len(texts)), 2):
        assert intersection_sizes[i, j] == len(shingles(texts[i]) & shingles(texts[j]))


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(count).integers(0, 2**64, count, np.uint64)
        for count in (1, 300, 2, 7, 40)
    ]
    assert compute_signatures(sets, 32, seed=0).tolist() == [
        reference_signature(elements, 32) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (400, 60), np.uint64)
    left_signatures, right_signatures = (
        compute_signatures(list(subsets), 128, seed=0)
        for subsets in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_lower_similarity_threshold_reduces_lsh_band_width():
    assert [
        choose_band_width(similarity, 256, 1e-5)
        for similarity in (1.0, 0.85, 0.8, 0.01)
    ] == [256, 7, 6, 1]


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(999, n) for n in range(500, 600)]
        + [(-5, 700), (700, -5), (8, 8)]
    )
    components_df = connected_components(
        table(spark, edges, left=int, right=int), links_per_task=40
    )
    assert dict(collect_sorted_tuples(components_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("block_weight", [500_000, 6_000])
def test_groups_match_all_pairs_comparison(spark, block_weight):
    rng = random.Random(4)
    base_words = generate_text("base", 150).split()
    chain_words = generate_text("chain", 400).split()

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_text(rng.random(), 1) if pos in positions else word
            for pos, word in enumerate(words)
        ]

    variants = [replace_random_words(base_words, rng.randint(0, 5)) for _ in range(50)]
    texts = (
        variants
        + [replace_random_words(words, 1) for words in variants]
        + [chain_words[pos : pos + 100] for pos in range(0, 300, 8)]
    )
    texts += [base_words[:100] + generate_text(n, 30).split() for n in range(20)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    shingle_sets = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = reference_connected_components(range(len(shingle_sets)), edges)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)),
        DedupSettings(block_weight=block_weight),
    )
    assert collect_sorted_tuples(groups_df) == [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in expected.items()
    ]


@pytest.fixture
def tiles(monkeypatch):
    """Record the input row count of each verification pass."""
    row_counts = []
    original_verified_links = near_duplicates._verified_links

    def spy_verified_links(df, *args):
        row_counts.append(df.count())
        return original_verified_links(df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    return row_counts


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tiles):
    documents_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text('passage', 75)} {generate_text(n, 25)}")
            for n in range(150)
        ],
    )
    assert all(
        row.kept
        for row in find_near_duplicate_groups(
            documents_df, DedupSettings(block_weight=6_000)
        ).collect()
    )
    assert tiles[0] > 0 and tiles[1] == 0


@pytest.mark.parametrize("with_original", [False, True])
def test_variants_just_below_threshold_do_not_trigger_all_pairs_comparison(
    spark, tiles, with_original
):
    # Each variant has a Jaccard similarity of 0.87 to the original and 0.77 to every other variant.
    original = generate_text("original", 104)
    rows = [(n, f"{original} {generate_text(n, 15)}") for n in range(150)] + [
        (999, original)
    ] * with_original
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), DedupSettings(block_weight=6_000)
    ).collect()
    assert sum(row.kept for row in groups) == (1 if with_original else 150)
    assert tiles[1] == 0


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark, odd_documents):
    boundary_rows = [
        (20, generate_text(20, 24)),
        (21, generate_text(20, 20)),
        (22, generate_text(22, 24)),
        (23, generate_text(22, 19)),
    ]
    duplicate_rows = [
        (30, generate_text(6, 30)),
        (31, generate_text(7, 30)),
        (32, "42\t!?"),
        (33, None),
        (34, generate_text(8, 99_000)),
    ]
    groups = find_near_duplicate_groups(
        odd_documents.unionByName(
            make_documents_df(spark, boundary_rows + duplicate_rows), True
        )
    ).collect()
    assert len(groups) == odd_documents.count() + 9
    assert {row.doc_id: row.component_id for row in groups if not row.kept} == {
        21: 20,
        30: 5,
        32: 4,
        34: 8,
    }


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []


def test_near_duplicates_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATES, sample_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.near_duplicates(spark, sample_dir), expected)
