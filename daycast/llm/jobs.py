"""Jobs that run each corpus operator on a full table from an input directory and report one row per record or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from daycast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from daycast.llm.frames import null_to_empty, read_table
from daycast.llm.html_extraction import extract_articles, learn_wrappers
from daycast.llm.labelled import TextClassifier, in_fold, text_score
from daycast.llm.language import identify_languages, train_language_model
from daycast.llm.near_duplicates import DedupSettings, find_near_duplicate_groups
from daycast.llm.packing import pack_documents
from daycast.llm.positional_index import PositionalIndex
from daycast.llm.quality import QUALITY_THRESHOLD, train_quality
from daycast.llm.sharding import write_shards
from daycast.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity

SHARDS = 8


def shard_manifest(
    spark: SparkSession, data_dir: str, shards_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into eight equal-length shards and return a manifest of the written files.

    ``size`` is the text's length in bytes plus one for its separator. ``law`` is always 'rows': shards are balanced
    by row count. ``grown_shard`` is always null because adding a shard would require repartitioning all of them.
    """
    size = octet_length(null_to_empty("text")).cast("long") + 1
    return write_shards(
        read_table(spark, data_dir, "documents"), SHARDS, size, shards_dir
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and list each piece with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    report = build_contamination_report(
        index, find_benchmark_matches(index, read_table(spark, data_dir, "benchmark"))
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, then label every document and its spans."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _score_report(documents, model, held_out, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 75% of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _score_report(documents, model, held_out, QUALITY_THRESHOLD)


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Group documents by the Jaccard similarity of their five-word shingles and flag the lowest id in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), DedupSettings(similarity)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a wrapper for each host and use it to extract the article from each of the host's pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_articles(pages, learn_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def _score_report(
    documents: DataFrame, model: TextClassifier, held_out: Column, threshold: float
) -> DataFrame:
    score = text_score(documents.sparkSession, model)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
