"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from daycast.session import new_scratch_path
from daycast.sources.inputs import get_input_path

# Bloom filter size in 64-bit words. It stays selective up to a few million keys and keeps the broadcast under 10 MB.
BLOOM_FILTER_WORDS = 1 << 18


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from an input directory."""
    return spark.read.parquet(get_input_path(data_dir, name))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def stored(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, by default in the shared scratch space, and read it back.

    Unlike a checkpoint, this allows downstream column pruning and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Drop most rows whose keys are not in ``keys_df`` without shuffling ``df``. Matching rows are always kept.

    This uses a fixed-size Bloom filter, so follow it with an exact join. False positives increase as it fills up.
    """
    return split_by_bloom_filter(df, keys_df, *keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``bloom_prefilter`` and the rest. Equal keys, including nulls, stay together."""
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 50)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (bloom_df["_word"] == word_index) & (
        bloom_df["_bits"].bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "semi"), df.join(
        broadcast(bloom_df), might_contain, "anti"
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_df`` using a null-safe anti join, preserving all columns."""
    ids_df = stored(excluded_df.select("doc_id").distinct())
    return documents_df.join(
        ids_df, documents_df["doc_id"].eqNullSafe(ids_df["doc_id"]), "anti"
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object with its class definition, which a plain broadcast requires to be installed on workers."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
