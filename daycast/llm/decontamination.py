"""Detect benchmark contamination in training text with a positional index, using only Spark SQL functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from daycast.llm.frames import null_to_empty
from daycast.llm.positional_index import PositionalIndex, term_of, split_words
from daycast.session import materialize

WINDOW_WORDS = 10

_DOCUMENT_KEY = ("doc_id", "version")


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Search the index for all occurrences of n-grams from the items in ``benchmark_df`` (``item_id, text``).

    An n-gram is ``window_words`` consecutive words of an item. A shorter item yields one n-gram, and an item with null
    text or no words yields none. Each word may be up to ``slop`` positions from its expected position, which also
    matches lightly edited passages. Returns ``doc_id, version, item_id`` and the positions of the ``first`` and
    ``last`` word of each match. Duplicate items count once, and other columns are ignored.
    """
    terms = col("terms")
    starts = sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1)))
    ngrams_df = materialize(
        benchmark_df.select(
            "item_id",
            transform(split_words(null_to_empty("text")), term_of).alias("terms"),
        )
        .filter(size(terms) > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice(terms, col("start"), window_words).alias("terms"))
        .withColumn("phrase", xxhash64(terms))
    )
    matches_df = index.search(ngrams_df.select("phrase", "terms").distinct(), slop)
    return matches_df.join(
        materialize(ngrams_df.select("phrase", "item_id").distinct()), "phrase"
    ).drop("phrase")


def build_contamination_report(
    index: PositionalIndex, matches_df: DataFrame
) -> DataFrame:
    """Aggregate the output of ``find_benchmark_matches`` into one row per indexed row.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (number of words in any match), ``spans`` (the ``first`` and
    ``last`` word of each run of matched words) and the sorted ``item_ids``. A clean document has 0 hits and two empty
    lists. Rows with a null or duplicate ID are each evaluated on their own text. An item with a null ID contributes
    hits but is omitted from ``item_ids``.
    """
    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    hits_df = (
        matches_df.withColumn(
            "opens", coalesce(col("first") > prev_max_end + 1, lit(True))
        )
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            collect_set("item_id").alias("item_ids"),
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum(col("last") - col("first") + 1).alias("n_hit"),
            sort_array(collect_list(struct("first", "last"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumnsRenamed({name: f"hit_{name}" for name in _DOCUMENT_KEY})
    )
    join_condition = [
        col(name).eqNullSafe(col(f"hit_{name}")) for name in _DOCUMENT_KEY
    ]
    return (
        index.lengths()
        .join(hits_df, join_condition, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )
