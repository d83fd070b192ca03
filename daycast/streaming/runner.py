"""Helpers for running available-now streaming queries and incrementally refreshing derived tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from daycast.functions.times import days_around
from daycast.operators.pruning import Days
from daycast.session import materialize
from daycast.store import FeatureStore
from daycast.store.specs import Field, TableSpec

_BATCH_ID = Field("batch_id", "bigint", "Micro-batch that last wrote the row")


def process_available_batches(
    store: FeatureStore,
    checkpoint_name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: Literal["append", "update"] = "append",
) -> None:
    """Call ``handle_batch`` with each unprocessed micro-batch and its batch ID, then stop the query.

    Progress is checkpointed in the store under ``checkpoint_name``. A failed batch is retried on the next call.
    """
    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation", (store.root / "checkpoints" / checkpoint_name).path
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def refresh_derived_table(
    store: FeatureStore,
    stream_df: DataFrame,
    source_spec: TableSpec,
    target_spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
    margin_days: int = 0,
) -> DataFrame:
    """Incrementally refresh the target table from a stream that may contain late, duplicate or corrected rows.

    Each micro-batch is upserted into the source table. ``transform`` then receives the source rows that match a
    batch row on ``group_keys`` and fall within ``margin_days`` of its event date, with ``is_new`` flagging rows from
    the current batch. It must return the target rows affected by the new rows.
    """
    source_table = store.table(
        replace(source_spec, fields=(*source_spec.fields, _BATCH_ID))
    )
    target_table = store.table(target_spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df
            if source_spec.precedence
            else batch_df.dropDuplicates(list(source_spec.keys))
        )
        upserted_df = source_table.upsert(
            updates_df.withColumn(_BATCH_ID.name, lit(batch_id))
        )
        event_date = col(source_spec.event_time).cast("date")
        batch_keys_df = upserted_df.select(
            *group_keys, event_date.alias("_day")
        ).distinct()
        affected_keys_df = batch_keys_df.withColumn(
            "_day", explode(days_around(col("_day"), -margin_days, margin_days))
        )
        candidates_df = source_table.read(
            days=Days.of(upserted_df, source_spec.event_time, margin_days)
        ).withColumn("_day", event_date)
        affected_df = candidates_df.join(
            materialize(affected_keys_df.distinct()), [*group_keys, "_day"], "left_semi"
        ).drop("_day")
        target_table.upsert(
            transform(affected_df.withColumn("is_new", col(_BATCH_ID.name) == batch_id))
        )

    process_available_batches(store, target_spec.name, stream_df, process_batch)
    return target_table.read()
