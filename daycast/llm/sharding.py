"""A seeded two-pass external shuffle that writes shards with equal row counts, using only Spark SQL functions.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random permutation of
all records, which is split into shards. The records themselves cross the network once.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daycast.llm.frames import stored
from daycast.operators.ranks import with_running_totals

BUCKET_BYTES = 64 * 1024**2
# Per-record memory overhead in a task. This also caps the number of records per bucket.
RECORD_OVERHEAD_BYTES = 256
# Skew threshold: a bucket only exceeds twice the mean row count by this much because of a hot key, not by chance.
CROWDING_ROWS = 100
COPIES_PER_TASK = 100_000


def write_shards(
    records: DataFrame,
    num_shards: int,
    size: Column,
    path: str | None = None,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``records``, write them to a new ``path`` partitioned by ``shard``, and return the written data.

    Adds the columns ``shard`` and ``slot`` (a contiguous row index within the shard), replacing any input columns
    with those names. Shard row counts differ by at most one, and a shard's files sorted by name are in slot order.
    ``size`` is each record's size in bytes, with null treated as zero. ``path`` defaults to the shared scratch
    space.

    The order depends on the records, the seed and the bucket size, but not on the input partitioning. Only ``keys``
    are hashed, so duplicate texts and large sources are distributed evenly. Records with null or duplicate keys are
    all kept; if they cause bucket skew, entire records are hashed instead. Empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    total_rows, total_bytes = records.agg(
        F.count("*"), coalesce(F.sum(size), lit(0))
    ).first()
    num_buckets = max(
        1, math.ceil((total_bytes + total_rows * RECORD_OVERHEAD_BYTES) / bucket_bytes)
    )
    bucket_id = pmod(xxhash64(lit(seed), "key"), lit(num_buckets)).cast("int")
    bucketed_df = records.select(
        struct(*keys).alias("key"), struct("*").alias("record")
    ).withColumn("bucket", bucket_id)
    bucket_sizes_df = _compute_bucket_sizes(bucketed_df)
    if not bucket_sizes_df.filter(
        col("rows") > 2 * total_rows / num_buckets + CROWDING_ROWS
    ).isEmpty():
        bucketed_df = _with_distinct_keys(bucketed_df).withColumn("bucket", bucket_id)
        bucket_sizes_df = _compute_bucket_sizes(bucketed_df)

    data_columns = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    sharded_df = (
        _shuffle_buckets(bucketed_df, bucket_sizes_df, num_buckets, seed)
        .withColumn(
            "shard",
            expr(f"cast(position * {num_shards} div {max(total_rows, 1)} as int)"),
        )
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select(
            *(col("record")[name].alias(name) for name in data_columns), "slot", "shard"
        )
    )
    return stored(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def fisher_yates(count: Column, draw_index: Callable[[Column], Column]) -> Column:
    """Compute a Fisher-Yates permutation of ``count`` items as an array of ``item, place`` structs.

    Step ``i`` swaps positions ``i`` and ``draw_index(i)``, which must be between 0 and ``i``. Spark arrays are
    immutable, so the swaps are traced instead: step ``i`` puts item ``i`` at ``draw_index(i)``, and each later step
    ``j`` that draws the item's current position moves it to position ``j``. Resolving these chains by pointer
    doubling takes ``O(count * log(count))`` work.
    """
    steps = sequence(lit(0).cast("long"), count - 1)

    # Each access to a position is encoded as position * count + step, so accesses sort by position and then by step.
    def decode_position(access: Column) -> Column:
        return call_function("div", access, count)

    def with_next_step(accesses: Column) -> Column:
        def decode_access(access: Column, index: Column) -> Column:
            next_access = get(accesses, index + 1)
            next_step = when(
                decode_position(next_access) == decode_position(access),
                next_access % count,
            )
            return struct(
                decode_position(access).alias("place"),
                (access % count).alias("step"),
                next_step.alias("next"),
            )

        return transform(accesses, decode_access)

    def resolve_final_positions(accesses: Column) -> Column:
        initial_pointers = transform(
            F.filter(accesses, lambda x: x.place == x.step),
            lambda x: coalesce(x.next, x.place),
        )
        initial_placements = F.filter(accesses, lambda x: x.place == draw_index(x.step))
        return aggregate(
            sequence(lit(0), ceil(log2(count))),
            initial_pointers,
            lambda pointers, _: transform(
                pointers, lambda position: pointers[position]
            ),
            lambda pointers: transform(
                initial_placements,
                lambda x: struct(
                    x.step.alias("item"),
                    coalesce(pointers[x.next], x.place).alias("place"),
                ),
            ),
        )

    target_accesses = transform(steps, lambda step: draw_index(step) * count + step)
    source_accesses = transform(steps, lambda step: step * count + step)
    return _bind(
        _bind(
            sort_array(array_union(target_accesses, source_accesses)), with_next_step
        ),
        resolve_final_positions,
    )


def _compute_bucket_sizes(records: DataFrame) -> DataFrame:
    return with_running_totals(
        records.groupBy("bucket").agg(F.count("*").alias("rows")),
        [],
        "bucket",
        ["rows"],
    )


def _with_distinct_keys(records: DataFrame) -> DataFrame:
    """Key each record by its content hash, salted with its duplicate index. Duplicates are counted before shuffling."""
    first_copy = col("first")
    num_copies = col("count")
    return (
        records.groupBy("record")
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), num_copies - 1, lit(COPIES_PER_TASK)))
        )
        .repartition(_content_hash(), first_copy)
        .withColumn(
            "copy",
            explode(
                sequence(
                    first_copy, least(first_copy + COPIES_PER_TASK, num_copies) - 1
                )
            ),
        )
        .select(struct(_content_hash(), "copy").alias("key"), "record")
    )


def _content_hash() -> Column:
    return xxhash64(col("record").cast("string"))


def _shuffle_buckets(
    records: DataFrame, bucket_sizes: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Assign each record its ``position`` in the global permutation, using one task per bucket.

    A bucket's permutation requires only its row count. The permutation rows are unioned with the records and paired
    with them by row number within the task, because a join would shuffle the records again.
    """
    permutation = fisher_yates(
        col("rows"), lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    positions_df = (
        bucket_sizes.repartitionById(num_buckets, "bucket")
        .select("bucket", "rows_below", inline(permutation))
        .select("bucket", "item", (col("rows_below") + col("place")).alias("position"))
    )
    is_record = col("item").isNull()
    row_type_window = Window.partitionBy("bucket", is_record).orderBy(
        "item", "key", "content"
    )
    return (
        records.withColumn("content", _content_hash())
        .unionByName(positions_df, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .withColumn("rank", row_number().over(row_type_window))
        .withColumn(
            "position", F.max("position").over(Window.partitionBy("bucket", "rank"))
        )
        .filter(is_record)
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a higher-order function."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]
