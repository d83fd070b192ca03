"""Tests that each corpus pipeline stage removes only the documents it targets."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, table

BENCHMARK_PASSAGE = generate_text("benchmark", 14, vocabulary=300)


def generate_clean_text(seed):
    return generate_text(seed, 120, vocabulary=300)


# Synthetic data: 'grobnik' is a toxic word, and low-quality text is generated by corrupting clean text.
CLEAN_DOCS = {n: generate_clean_text(n) for n in range(150)}
TOXIC_DOCS = {n: f"{generate_clean_text(n)} grobnik" for n in range(200, 230)}
LOW_QUALITY_DOCS = {
    n: generate_clean_text(n).upper().replace(" ", "!! ") for n in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[7],
    401: f"{CLEAN_DOCS[8]} {generate_text(1, 20, vocabulary=300)}",
}
CONTAMINATED_DOCS = {
    500: f"{generate_clean_text(500)} {BENCHMARK_PASSAGE} {generate_clean_text(501)}"
}
# Retained because the toxicity filter removes its near-duplicate before deduplication runs.
CLEAN_NEAR_DUPLICATE_DOCS = {600: generate_clean_text(200)}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS
        if n % 5
    ]
    for table_name, df in {
        "documents": make_documents_df(
            spark,
            (
                CLEAN_DOCS
                | TOXIC_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | CLEAN_NEAR_DUPLICATE_DOCS
            ).items(),
        ),
        "labels": table(spark, labels, doc_id=int, quality=int, toxic=int),
        "benchmark": table(
            spark,
            [(1, BENCHMARK_PASSAGE), (2, generate_text(7, 10))],
            item_id=int,
            text=str,
        ),
    }.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def test_only_clean_documents_are_packed(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(
        CLEAN_DOCS | CLEAN_NEAR_DUPLICATE_DOCS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


@pytest.mark.parametrize(
    "name", ["toxicity", "quality", "near_duplicates", "decontamination"]
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, corpus_dir, odd_documents, name
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, corpus_dir)
    assert filtered_df.schema == odd_documents.schema
    rows = filtered_df.collect()
    removed = Counter(EDGE_CASE_ROWS) - Counter((row.doc_id, row.text) for row in rows)
    assert {row.score for row in rows} == {"clash"} and len(
        rows
    ) + removed.total() == len(EDGE_CASE_ROWS)
    if name == "quality":
        assert all(text for _, text in removed)
    else:
        assert {doc_id for doc_id, _ in removed} == (
            {None} if name == "decontamination" else set()
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus_dir, no_documents, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, no_documents, corpus_dir).collect()
        == []
    )
