"""Helpers for building small synthetic corpora."""

import io
import random
from collections.abc import Sequence
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names of columns that the operators create.
CONFLICTING_COLUMNS = """score lang spans host wrapper version position term bucket key record item rank shard slot hub tile block
    component kept n_shingles start length ids state label path turns fingerprint _word _bits""".split()


def generate_text(
    seed: object,
    num_words: int,
    alphabet: str = "abcdefghij",
    vocabulary: int | None = None,
) -> str:
    """Generate random words that are effectively unique, or sample from a fixed set of ``vocabulary`` words."""
    rng = random.Random(str(seed))
    if vocabulary:
        return " ".join(
            rng.choices(
                generate_text(alphabet, vocabulary, alphabet).split(), k=num_words
            )
        )
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Sequence[tuple], **columns: type) -> DataFrame:
    """Create a DataFrame with the given ``int`` and ``str`` columns."""
    schema = pa.schema(
        {
            name: pa.int64() if data_type is int else pa.string()
            for name, data_type in columns.items()
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, list(rows), doc_id=int, text=str)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create."""
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "42 !?"),
    (5, generate_text(5, 30)),
    (5, generate_text(5, 30)),
    (5, generate_text(6, 30)),
    (None, generate_text(7, 30)),
    (None, None),
    (-(2**63), "\0 Ärger 日本語 🙂 <|endoftext|>"),
    (8, generate_text(8, 100_000)),
    (9, "x" * 20_000),
]
