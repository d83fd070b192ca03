"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages, which are scored on its character unigrams and trigrams. Viterbi
decoding over the words, with a penalty for each language switch, then segments the text into spans.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from daycast.llm.arrays import offsets_to_row_indices, rebatch_by_size
from daycast.llm.frames import broadcast_model, select_texts
from daycast.llm.scripts import SCRIPT_COUNT, Alphabet, ScriptWords
from daycast.llm.viterbi import decode_spans

UNDETERMINED = "und"
# The model stores two bytes per (language, bucket) pair, so it cannot exceed 64 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
# Scores are fixed-point integers in 1/UNITS_PER_NAT nats. Each letter is in four features, so sums are divided by 4.
UNITS_PER_NAT = 64
FEATURES_PER_LETTER = 4
SMOOTHING = 0.01

_EXCLUDED_SCORE = -(1 << 24)
_SCHEMA = "doc_id long, lang string, score double, spans array<struct<start long, stop long, lang string>>"


@dataclass
class LanguageModel:
    """Languages by descending training frequency, with per-bucket log probabilities and a per-script candidate mask."""

    alphabet: Alphabet
    languages: list[str]
    log_shares: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return each word's score for every language, relative to its best-scoring language."""
        unigram_scores, trigram_scores = (
            self.log_shares.take(buckets, axis=0)
            for buckets in _hash_features(words.letters)
        )
        scores = np.add.reduceat(
            unigram_scores + trigram_scores, words.starts - 1, dtype=np.int64
        ).T.copy()
        scores[~self.candidates.take(words.scripts, axis=1)] = (
            np.iinfo(np.int64).min // 2
        )
        return (
            np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE).astype(np.int32).T
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> dict[str, pa.Array]:
        """Predict the ``lang``, ``score`` and ``spans`` of each text."""
        words = self.alphabet.words(texts)
        scores = self.word_scores(words)
        first_words, labels = decode_spans(
            scores, words.bounds, round(switch_penalty * UNITS_PER_NAT)
        )
        last_words = np.append(first_words, len(scores))[1:] - 1
        span_bounds = np.searchsorted(first_words, words.bounds)
        rows = offsets_to_row_indices(span_bounds)

        span_scores = (
            np.add.reduceat(scores, first_words, dtype=np.int64) / UNITS_PER_NAT
        )
        confidence = np.exp(
            span_scores[np.arange(len(first_words)), labels]
            - np.logaddexp.reduce(span_scores, axis=1)
        )
        letters_per_span = np.add.reduceat(words.stops - words.starts, first_words)
        votes = np.zeros((len(texts), len(self.languages)))
        np.add.at(votes, (rows, labels), letters_per_span * confidence)
        letters_per_text = np.bincount(rows, letters_per_span, len(texts))

        language_names = pa.array([*self.languages, UNDETERMINED])
        text_offsets = words.text_starts[rows]
        fields = [
            words.starts[first_words] - text_offsets,
            words.stops[last_words] - text_offsets,
            language_names.take(labels),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
        return {
            "lang": language_names.take(
                np.where(
                    letters_per_text > 0, votes.argmax(axis=1), len(self.languages)
                )
            ),
            "score": pa.array(
                np.minimum(votes.max(axis=1) / np.maximum(letters_per_text, 1), 1)
            ),
            "spans": pa.ListArray.from_arrays(span_bounds, spans),
        }


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model from the script, unigram and trigram counts of all rows with non-null ``text`` and ``lang``.

    Rows are not deduplicated. With no training rows, the model's only language is 'und'.
    """
    examples = documents.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    lang_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} different values"
        )
    languages = [row.lang for row in lang_counts] or [UNDETERMINED]
    alphabet = Alphabet()
    alphabet_broadcast = broadcast_model(documents.sparkSession, alphabet)

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_features(batches, alphabet_broadcast.value, languages)

    totals = (
        examples.mapInArrow(count_partition_features, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS + SCRIPT_COUNT), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    bucket_probs, script_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(counts, [BUCKETS], axis=1)
    )
    log_probs = np.rint(
        np.log(bucket_probs.T + SMOOTHING / BUCKETS)
        * UNITS_PER_NAT
        / FEATURES_PER_LETTER
    )
    log_probs[0] = 0
    candidates = script_probs >= MIN_SCRIPT_SHARE
    return LanguageModel(
        alphabet,
        languages,
        log_probs.astype(np.int16, "C"),
        candidates | ~candidates.any(axis=0),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return ``doc_id, lang, score, spans`` for each row of ``doc_id, text``, based only on that row's full text.

    ``spans`` gives the ``start`` and ``stop`` offsets, in code points, and the ``lang`` of each monolingual span. A
    language switch costs ``switch_penalty`` nats. ``score`` is the fraction of the text's letters in spans of
    ``lang``, weighted by span confidence, and ``lang`` is the language with the highest score.

    Null texts and texts without letters get 'und', a score of 0 and no spans. Ties, such as for a script with no
    known language, go to the language with the most training rows. Null and duplicate ids pass through, and other
    columns are ignored.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(
            batches, size=(1 << 21) // max(len(model_broadcast.value.languages), 8)
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **model_broadcast.value.label(batch["text"], switch_penalty),
                }
            )

    return select_texts(documents).mapInArrow(predict_batches, _SCHEMA)


def _hash_features(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and centred trigram buckets of each character except the first and last; 0 for non-letters."""
    unigram_hashes = letters[1:-1] * np.uint32(0x9E3779B1)
    trigram_hashes = (
        letters[:-2] * np.uint32(0x85EBCA6B) + unigram_hashes + letters[2:]
    ) * np.uint32(0xC2B2AE35)
    trigram_hashes *= unigram_hashes != 0
    return unigram_hashes >> (32 - BUCKET_BITS), trigram_hashes >> (32 - BUCKET_BITS)


def _count_features(
    batches: Iterable[pa.RecordBatch], alphabet: Alphabet, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts, keyed by flat index into the languages x (buckets + scripts) matrix."""
    counts = defaultdict(lambda: np.zeros(BUCKETS + SCRIPT_COUNT, np.int64))
    for batch in rebatch_by_size(batches):
        for language in pc.unique(batch["lang"]):
            words = alphabet.words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            feature_counts = counts[languages.index(language.as_py())]
            for buckets in _hash_features(words.letters):
                feature_counts[1:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)[1:]
            feature_counts[BUCKETS:] += np.bincount(
                words.scripts, minlength=SCRIPT_COUNT
            )
    for row, feature_counts in counts.items():
        columns = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "cell": row * len(feature_counts) + columns,
                "count": feature_counts[columns],
            }
        )
