"""Tests for phrase and proximity search in the positional index, with a brute-force scan as reference."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, transform

from daycast.llm import jobs, jobs_sql
from daycast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from daycast.llm.positional_index import PositionalIndex, term_of, split_words
from tests.comparing import collect_sorted_tuples, assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, ngram_size):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
            if size
        }
        for pos in range(len(doc_words) - size + 1):
            if tuple(doc_words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(matched_ids - {None})),
    )


def assert_contamination_report(spark, rows, items, ngram_size):
    index = PositionalIndex.build(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    benchmark_df = with_conflicting_columns(table(spark, items, item_id=int, text=str))
    report = build_contamination_report(
        index, find_benchmark_matches(index, benchmark_df, ngram_size)
    ).collect()
    assert Counter(
        (
            doc_id,
            n_words,
            n_hit,
            frozenset(pos for first, last in spans for pos in range(first, last + 1)),
            tuple(item_ids),
        )
        for doc_id, n_words, n_hit, spans, item_ids in report
    ) == Counter(
        (doc_id, *brute_force_overlap(text, items, ngram_size)) for doc_id, text in rows
    )
    return report


def test_small_vocabulary_report_matches_brute_force(spark):
    rng = random.Random(3)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é", "7"]) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    rows = [(n, make_random_text(rng.randint(0, 40))) for n in range(150)]
    report = assert_contamination_report(
        spark,
        rows,
        [
            (n, make_random_text(num_words))
            for n, num_words in enumerate((2, 3, 4, 5, 9, 9, 30))
        ],
        4,
    )
    assert 0 < sum(row.n_hit > 0 for row in report) < len(rows)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    tail = " ".join(generate_text(8, 100_000).split()[-12:])
    # This passage would match only if the word positions of the two documents with doc_id 5 were merged.
    spliced_passage = " ".join(
        generate_text(5, 30).split()[:5] + generate_text(6, 30).split()[5:10]
    )
    items = [
        (1, None),
        (2, "?!"),
        (3, "42"),
        (3, "42"),
        (4, tail.upper()),
        (None, generate_text(7, 10)),
        (5, spliced_passage),
    ]
    report = assert_contamination_report(
        spark, EDGE_CASE_ROWS, [*items, (6, generate_text(5, 11)), (7, "ärger")], 10
    )
    assert sorted(row.n_hit for row in report if row.n_hit) == [1, 10, 11, 11, 12]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_hits(spark, rows, items):
    assert_contamination_report(spark, rows, items, 10)


def test_proximity_search_matches_within_slop_without_broadcast(spark, tmp_path):
    texts = [
        "p q r s",
        "x p q x r s",
        "p r q s",
        "p q x x x r s",
        "p q r",
        "p p p q q q r r r",
    ]
    PositionalIndex.build(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    phrases_df = (
        spark.range(1)
        .select("id", transform(split_words(lit("P q r s")), term_of))
        .toDF("phrase", "terms")
    )
    matches_df = index.search(phrases_df, slop=1, max_broadcast_terms=0)
    assert collect_sorted_tuples(matches_df, "doc_id", "first", "last") == [
        (0, 0, 3),
        (1, 1, 5),
        (2, 0, 3),
    ]


def test_contamination_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, sample_dir), expected)
