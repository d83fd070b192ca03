"""Group conversation turns into training examples of bounded size, ordered for building prefix trees.

The first pass shuffles only a size and a hash per conversation to find those that are too large for one row or share
a prefix with another. All other conversations form complete trees after a single shuffle groups their turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daycast.llm.frames import (
    null_to_empty,
    bloom_prefilter,
    split_by_bloom_filter,
    stored,
)
from daycast.operators.ranks import with_running_totals

# About a million tokens, which exceeds a model's context window.
PART_BYTES = 4 * 1024**2
# Per-turn overhead on top of the role and text. This bounds the number of turns in a part.
TURN_OVERHEAD_BYTES = 64

_TURN_SENTINEL = 2**63 - 1


def gather_examples(turns_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Group ``conv_id, turn, role, text`` rows into ``conv_id, part, turns`` examples with sorted turns.

    ``part`` is null for an unsplit conversation. Examples that share a prefix are sorted in depth-first prefix tree
    order and range-partitioned on that order, which also handles skew from a very common first turn.
    """
    df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_TURN_SENTINEL)).alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    summary_df = stored(
        df.select(
            "conv_id",
            "turn",
            _turn_size_bytes().alias("bytes"),
            xxhash64("role", "text").alias("content"),
        )
        .groupBy("conv_id")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min(struct("turn", "content")).content.alias("opening"),
        )
    )
    oversized_df = summary_df.filter(col("bytes") > part_bytes)
    parts_df = None
    if not oversized_df.isEmpty():
        split_candidates_df, df = split_by_bloom_filter(df, oversized_df, "conv_id")
        parts_df = _split_conversations(split_candidates_df, part_bytes)

    common_prefixes_df = summary_df.groupBy("opening").count().filter("count > 1")
    shared_df, unshared_df = split_by_bloom_filter(
        df, bloom_prefilter(summary_df, common_prefixes_df, "opening"), "conv_id"
    )
    return (
        (
            _group_whole_conversations(shared_df)
            if parts_df is None
            else _group_whole_conversations(shared_df).union(parts_df)
        )
        .withColumn(
            "path", transform("turns", lambda turn: xxhash64(turn.role, turn.text))
        )
        .repartitionByRange("path", "conv_id", "part")
        .sortWithinPartitions("path", "conv_id", "part")
        .drop("path")
        .union(_group_whole_conversations(unshared_df))
    )


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    grouped_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(_turn_struct())).alias("turns")
    )
    return grouped_df.select("conv_id", lit(None).cast("long").alias("part"), "turns")


def _split_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations wherever the cumulative size of their turns crosses a multiple of ``part_bytes``.

    Rows with the same turn number are hash-distributed over their combined byte range. Duplicate rows are
    run-length encoded for the shuffle, with each run limited to one part.
    """
    # Wrapping the ID in a struct makes the join key null-safe.
    counts_df = turns_df.groupBy(
        struct("conv_id").alias("key"), "turn", "role", "text"
    ).count()
    run_start, count = col("first"), col("count")
    sizes_df = counts_df.groupBy("key", "turn").agg(
        F.sum(count * _turn_size_bytes()).alias("bytes")
    )
    max_copies = ceil(part_bytes / _turn_size_bytes())
    byte_offset = col("bytes_below") + pmod(
        xxhash64("role", "text", run_start), "bytes"
    )
    part = when(
        col("bytes_total") > part_bytes,
        call_function("div", byte_offset, lit(part_bytes)),
    )
    runs = sort_array(
        collect_list(
            struct(
                _turn_struct().alias("row"),
                least(max_copies, count - run_start).alias("copies"),
            )
        )
    )
    return (
        counts_df.join(
            with_running_totals(sizes_df, ["key"], "turn", ["bytes"]), ["key", "turn"]
        )
        .withColumn("first", explode(sequence(lit(0), count - 1, max_copies)))
        .groupBy(col("key.conv_id").alias("conv_id"), part.alias("part"))
        .agg(
            flatten(
                transform(
                    runs, lambda run: array_repeat(run.row, run.copies.cast("int"))
                )
            ).alias("turns")
        )
    )


def _turn_struct() -> Column:
    return struct("turn", "role", "text")


def _turn_size_bytes() -> Column:
    return (
        octet_length("role").cast("long") + octet_length("text") + TURN_OVERHEAD_BYTES
    )
