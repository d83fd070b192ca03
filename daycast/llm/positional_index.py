"""A positional inverted index with phrase and proximity search, using only Spark SQL functions.

The index is partitioned by document, like search engine segments: each input split becomes one Parquet file of
postings sorted by term. Building it requires no shuffle, and even the most frequent word's posting list is spread
across all files. A term is the 64-bit hash of a word.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from daycast.llm.frames import bloom_prefilter, stored, select_texts
from daycast.session import materialize

# All non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Above this total number of phrase terms, use a shuffle join against the postings instead of a broadcast join.
MAX_BROADCAST_TERMS = 2_000_000


def split_words(text: Column) -> Column:
    """Split text into words, preserving case. A word is a run of ASCII alphanumeric or non-ASCII characters."""
    return array_remove(split(text, SEPARATORS), "")


def term_of(word: Column) -> Column:
    """Hash a word to its index term, lowercasing ASCII letters only."""
    is_ascii = octet_length(word) == length(word)
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowercased))


@dataclass(frozen=True)
class PositionalIndex:
    """An index of ``term, doc_id, version, position`` postings; ``version`` distinguishes texts that share an ID.

    Each text ends with a sentinel posting for the empty word, whose position is the text's word count.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index ``doc_id, text`` rows in a new directory (default: shared scratch space). Null text has no words."""
        words = concat(split_words(col("text")), array(lit("")))
        postings_df = (
            select_texts(documents)
            .withColumn("version", F.hash("text"))
            .select("doc_id", "version", posexplode(words).alias("position", "word"))
            .select(term_of(col("word")).alias("term"), "doc_id", "version", "position")
        )
        return cls(stored(postings_df.sortWithinPartitions("term"), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id, version, n_words`` for each indexed row."""
        sentinels_df = self.postings.filter(col("term") == term_of(lit("")))
        return sentinels_df.select(
            "doc_id", "version", col("position").cast("long").alias("n_words")
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, given as distinct rows with a ``phrase`` ID and a ``terms`` array.

        A match is anchored on the phrase's rarest term, and every other term must be within ``slop`` words of its
        expected position; ``slop=0`` requires an exact match. Returns ``phrase, doc_id, version`` and the positions
        of the ``first`` and ``last`` matched words.

        Each phrase's two shortest posting lists are intersected first. From the longer lists, only postings near
        the resulting candidates are shuffled.
        """
        terms_df = materialize(
            phrases.select("phrase", posexplode("terms").alias("offset", "term"))
        )
        maybe_broadcast = (
            broadcast if terms_df.count() <= max_broadcast_terms else lambda df: df
        )
        postings_df = self.postings.join(
            maybe_broadcast(terms_df.select("term").distinct()), "term", "semi"
        )
        ranked_terms_df = _rank_terms_by_rarity(terms_df, postings_df, maybe_broadcast)
        candidates_df = _intersect_rarest(
            ranked_terms_df, self.postings, slop, maybe_broadcast
        )

        positions_df = _explode_candidate_positions(
            candidates_df.join(maybe_broadcast(ranked_terms_df), "phrase"), slop
        )
        nearby_postings_df = bloom_prefilter(
            postings_df, positions_df, "doc_id", shiftright("position", 5)
        )
        return (
            _filter_by_postings(positions_df, nearby_postings_df)
            .groupBy("doc_id", "version", "phrase", "anchor", "length")
            .agg(
                size(collect_set("rank")).alias("found"),
                F.min("position").alias("first"),
                F.max("position").alias("last"),
            )
            .filter(col("found") == col("length"))
            .select("phrase", "doc_id", "version", "first", "last")
        )


def _rank_terms_by_rarity(
    terms: DataFrame,
    postings: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each phrase's terms with their ``rank`` (rarest first) and word offset ``gap`` from the rarest term."""
    phrase_window = Window.partitionBy("phrase")
    rarity_window = phrase_window.orderBy(col("count").asc_nulls_first(), "offset")
    return materialize(
        terms.join(
            maybe_broadcast(postings.groupBy("term").count()), "term", "left"
        ).select(
            "phrase",
            "term",
            row_number().over(rarity_window).alias("rank"),
            (col("offset") - first("offset").over(rarity_window)).alias("gap"),
            count("*").over(phrase_window).alias("length"),
        )
    )


def _intersect_rarest(
    ranked_terms: DataFrame,
    postings: DataFrame,
    slop: int,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the ``anchor`` positions of each phrase's rarest term where the second rarest is at a matching distance.

    Overlapping phrases usually share their two rarest terms, in which case the posting lists are intersected once.
    """
    is_second_rarest = col("rank") == least(col("length"), lit(2))
    pairs_df = ranked_terms.groupBy("phrase").agg(
        min_by("term", "rank").alias("rarest"),
        F.max(when(is_second_rarest, col("term"))).alias("term"),
        F.max(when(is_second_rarest, col("gap"))).alias("gap"),
    )
    pair_keys = ["rarest", "term", "gap"]
    anchors_df = postings.withColumnsRenamed({"term": "rarest", "position": "anchor"})
    positions_df = _explode_candidate_positions(
        anchors_df.join(
            maybe_broadcast(pairs_df.select(*pair_keys).distinct()), "rarest"
        ),
        slop,
    )
    matched_df = _filter_by_postings(
        positions_df,
        postings.join(
            maybe_broadcast(pairs_df.select("term").distinct()), "term", "semi"
        ),
    )
    return materialize(
        matched_df.join(maybe_broadcast(pairs_df), pair_keys).select(
            "doc_id", "version", "phrase", "anchor"
        )
    )


def _explode_candidate_positions(anchored_terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per candidate ``position`` within ``slop`` of ``anchor + gap``."""
    expected_pos = col("anchor") + col("gap")
    return anchored_terms.withColumn(
        "position",
        (
            explode(sequence(expected_pos - slop, expected_pos + slop))
            if slop
            else expected_pos
        ),
    )


def _filter_by_postings(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the rows of ``candidates`` that have a matching posting."""
    other_df = postings.toDF(*(f"other_{name}" for name in postings.columns))
    join_conditions = [
        col(name) == col(f"other_{name}") for name in ("version", "position", "term")
    ]
    return candidates.join(
        other_df,
        [*join_conditions, col("doc_id").eqNullSafe(col("other_doc_id"))],
        "semi",
    )
