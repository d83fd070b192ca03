"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the previous stage's output and the input directory. The directory's ``documents`` and ``labels``
tables train the two classifiers, and its ``benchmark`` table holds the passages to exclude from training.

The four filters return retained rows unchanged and preserve all columns, regardless of name. The classifiers score
each row independently. The last two filters work on ``doc_id``, so rows sharing an ID (including null) are kept or
dropped together. Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daycast.llm.decontamination import find_benchmark_matches
from daycast.llm.frames import read_table, stored, exclude_documents
from daycast.llm.labelled import text_score
from daycast.llm.near_duplicates import find_near_duplicate_groups
from daycast.llm.packing import pack_documents
from daycast.llm.positional_index import PositionalIndex
from daycast.llm.quality import QUALITY_THRESHOLD, train_quality
from daycast.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from daycast.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of 0.5 or higher."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(text_score(spark, model) < TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being high quality is below 0.7."""
    model = train_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(text_score(spark, model) >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity (threshold 0.8) and keep the lowest ID per cluster."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).filter(~col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return exclude_documents(
        docs,
        find_benchmark_matches(
            PositionalIndex.build(docs), read_table(spark, sf_dir, "benchmark")
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its position and token IDs."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line. Use ``spark-submit`` to select the cluster."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="new folder for the packed pieces",
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
