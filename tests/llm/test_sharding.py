"""Tests for the external shuffle, covering equivalence to sequential Fisher-Yates and the output shard files."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, size

from daycast.llm import jobs, sharding
from daycast.llm.sharding import fisher_yates, write_shards
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, get_physical_plan


def shuffle(df, num_shards, path=None, **options):
    return write_shards(df, num_shards, octet_length("text"), path, **options)


def test_fisher_yates_matches_sequential_reference(spark):
    rng = random.Random(1)
    draw_sequences = [
        [rng.randint(0, step) for step in range(count)]
        for count in (1, 2, 3, 7, 64, 65, 900)
    ]
    draw_sequences += [
        [0] * 40,
        list(range(40)),
        [max(step - 1, 0) for step in range(129)],
    ]
    draws_df = spark.createDataFrame(
        [(draws,) for draws in draw_sequences], "draws array<long>"
    )
    permutations_df = draws_df.select(
        "draws",
        fisher_yates(size("draws").cast("long"), lambda step: col("draws")[step]),
    )
    for draws, permutation in permutations_df.collect():
        expected = list(range(len(draws)))
        for step, swap_index in enumerate(draws):
            expected[step], expected[swap_index] = expected[swap_index], expected[step]
        assert sorted((position, item) for item, position in permutation) == list(
            enumerate(expected)
        )


def test_shards_are_balanced_ordered_by_slot_and_independent_of_partitioning(
    spark, tmp_path
):
    documents_df = make_documents_df(
        spark, [(n, "copy" if n % 3 else f"text {n}") for n in range(1003)]
    )
    sharded_df = shuffle(documents_df, 8, str(tmp_path / "shards"), bucket_bytes=40_000)
    shard_tables = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(8)
    ]
    assert {len(shard) for shard in shard_tables} == {125, 126}
    assert all(
        shard["slot"].to_pylist() == list(range(len(shard))) for shard in shard_tables
    )
    assert all(400 < shard["doc_id"].to_numpy().mean() < 600 for shard in shard_tables)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        documents_df
    )
    assert collect_sorted_tuples(
        shuffle(documents_df.repartition(5), 8, bucket_bytes=40_000)
    ) == collect_sorted_tuples(sharded_df)
    assert collect_sorted_tuples(
        shuffle(documents_df, 8, bucket_bytes=40_000, seed=1)
    ) != collect_sorted_tuples(sharded_df)


def test_plan_shuffles_records_once_without_python_udfs_or_joins(spark, monkeypatch):
    monkeypatch.setattr(sharding, "stored", lambda df, *_, **__: df)
    plan = get_physical_plan(
        shuffle(
            make_documents_df(spark, [(n, "text") for n in range(99)]),
            8,
            bucket_bytes=5_000,
        )
    )
    assert plan.partition("Union")[0].count("Exchange") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Join"))


def test_skewed_key_is_distributed_across_shards(spark):
    documents_df = make_documents_df(
        spark, [(7, "copy")] * 600 + [(None, f"text {n}") for n in range(600)]
    )
    sharded_df = shuffle(documents_df, 4, bucket_bytes=20_000)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        documents_df
    )
    assert all(
        110 < count < 190
        for _, count in collect_sorted_tuples(
            sharded_df.groupBy("shard").agg(F.count("doc_id"))
        )
    )


def test_sharding_preserves_edge_case_rows_and_columns(odd_documents):
    sharded_rows = shuffle(odd_documents, 20).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {
        (row.slot, row.bucket, row.record, row.position) for row in sharded_rows
    } == {(0, "clash", "clash", "clash")}
    assert len({row.shard for row in sharded_rows}) == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows_and_zero_shards_raises(no_documents):
    assert shuffle(no_documents, 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle(no_documents, 0)


def test_manifest_reports_size_in_bytes(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "123456789"), (3, "é")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest = collect_sorted_tuples(
        jobs.shard_manifest(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "slot",
    )
    assert manifest == [
        (1, 1, 0, "rows", 0),
        (2, 10, 0xCBF43926, "rows", 0),
        (3, 3, 0x0E048D3E, "rows", 0),
    ]
