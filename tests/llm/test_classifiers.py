"""Tests for the toxicity and quality classifiers on held-out texts."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from daycast.llm import jobs
from daycast.llm.frames import read_table
from daycast.llm.labelled import in_fold, sample_labelled_texts, sigmoid, text_score
from daycast.llm.quality import CompressionSettings, fit_platt_scaling, train_quality
from daycast.llm.toxicity import (
    FtrlSettings,
    fit_ftrl,
    extract_text_features,
    train_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

TRAINERS = [train_toxicity, train_quality]


def fit_classifier(spark, train, examples, **options):
    labels_df = table(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        doc_id=int,
        mark=int,
    )
    return train(
        make_documents_df(spark, enumerate(text for text, _ in examples)),
        labels_df,
        "mark",
        **options,
    )


def generate_filler_text(seed, num_words=40):
    return generate_text(seed, num_words, vocabulary=300)


def test_ftrl_matches_reference_per_coordinate_update():
    rng = np.random.default_rng(0)
    settings = FtrlSettings(alpha=0.5, l1=1.5, l2=0.2, epochs=2)
    examples = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    labels = np.array([0 in example for example in examples], int)
    values = rng.random(12)
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i):
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[i]) <= settings.l1
            else -(z[i] - math.copysign(settings.l1, z[i])) / denominator
        )

    for example, label in [*zip(examples, labels)] * 2:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * values[i] for i in example)))
            - label
        )
        for i in example:
            gradient = error * values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2
    weights = fit_ftrl(examples, labels, values, settings)
    assert (
        weights == pytest.approx([compute_weight(i) for i in range(12)])
        and 0 < np.count_nonzero(weights) < 12
    )


@pytest.mark.parametrize("bytes_per_task", [10**9, 150_000])
def test_toxicity_model_learns_words_and_skip_grams_with_sparse_weights(
    spark, bytes_per_task
):
    # Synthetic data: 'grobnik' and the skip-gram 'you ... turnip' are toxic; 'you' or 'turnip' alone is not.
    templates = [
        ("Grobnik!", 1),
        ("you {} turnip", 1),
        ("turnip {} you", 0),
        ("you", 0),
        ("turnip", 0),
        ("", 0),
    ]
    examples = [
        (
            f"{generate_filler_text(n)} {template.format(generate_text(n, 1))} {generate_filler_text(-n)}",
            label,
        )
        for n, (template, label) in enumerate(templates * 150)
    ]
    model = fit_classifier(
        spark,
        train_toxicity,
        examples[:780],
        settings=FtrlSettings(bytes_per_task=bytes_per_task),
    )
    texts, labels = zip(
        *examples[780:],
        (f"{generate_text(0, 50_000)} grobniks", 1),
        (generate_text(0, 50_000), 0),
    )
    assert (model.probabilities(pa.array(texts)) >= 0.5).tolist() == list(labels)
    features = np.concatenate(
        [
            batch
            for _, batch in extract_text_features(
                pa.array(text for text, _ in examples), 1
            )
        ]
    )
    assert len(model.weights) < len(set(features)) / 500


def test_toxicity_model_flags_stem_only_when_repeated(spark):
    # Synthetic data: one word with the prefix 'zlump' is non-toxic, but three are toxic.
    def make_text(seed, mentions):
        return generate_filler_text(seed) + "".join(
            f" zlump{generate_text((seed, n), 1)} {generate_filler_text((seed, n), 3)}"
            for n in range(mentions)
        )

    examples = [
        (make_text(n, mentions), int(mentions == 3))
        for n, mentions in enumerate([0, 1, 1, 3] * 150)
    ]
    model = fit_classifier(spark, train_toxicity, examples[:500])
    texts, labels = zip(*examples[500:])
    assert (model.probabilities(pa.array(texts)) >= 0.5).tolist() == list(labels)


@pytest.mark.parametrize("dictionary_bytes", [4_000, 1_000_000])
def test_quality_model_detects_corruption_even_after_clean_prefix(
    spark, dictionary_bytes
):
    # Generate low-quality examples by corrupting clean text.
    def corrupt_text(text):
        return text.upper().replace(" ", "!! ")

    examples = [
        (
            (generate_filler_text(n, 80), 1)
            if n % 4
            else (corrupt_text(generate_filler_text(n, 80)), 0)
        )
        for n in range(240)
    ]
    model = fit_classifier(
        spark,
        train_quality,
        examples[:200],
        settings=CompressionSettings(dictionary_bytes),
    )
    texts, labels = zip(
        *examples[200:],
        (generate_filler_text(0, 20_000), 1),
        (
            generate_filler_text(0, 2_000)
            + corrupt_text(generate_filler_text(1, 20_000)),
            0,
        ),
    )
    assert (model.probabilities(pa.array(texts)) >= 0.7).tolist() == list(labels)


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(0, 0.1, 20_000)
    labels = (rng.random(len(raw_scores)) < sigmoid(25 * raw_scores + 1)).astype(int)
    assert fit_platt_scaling(raw_scores, labels) == pytest.approx((25, 1), rel=0.07)


def test_labelled_sample_is_capped_and_deduplicated(spark):
    documents_df = make_documents_df(
        spark, [(n, "copy" if n < 100 else f"text {n}") for n in range(300)]
    )
    labels_df = table(
        spark, [(n, n % 3 or None) for n in range(400)], doc_id=int, mark=int
    )
    assert (
        sample_labelled_texts(documents_df, labels_df, "mark", 1000).count() == 1 + 67
    )
    assert 0 < sample_labelled_texts(documents_df, labels_df, "mark", 20).count() <= 20


@pytest.mark.parametrize("train", TRAINERS)
def test_training_and_scoring_handle_edge_case_rows(spark, odd_documents, train):
    labels = [
        (1, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (5, 1),
        (None, 1),
        (8, 0),
        (9, 0),
        (9, 1),
        (77, 1),
    ]
    model = train(
        odd_documents,
        with_conflicting_columns(table(spark, labels, doc_id=int, mark=int)),
        "mark",
    )
    scored_rows = odd_documents.select("doc_id", text_score(spark, model)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[1] == dict(scored_rows)[2]


@pytest.mark.parametrize(
    ("train", "untrained_score"), [(train_toxicity, 0.0), (train_quality, 1.0)]
)
def test_model_rejects_nothing_with_empty_or_clean_only_training_data(
    spark, no_documents, train, untrained_score
):
    texts = pa.array(["", generate_filler_text(99)])
    untrained_model = fit_classifier(spark, train, [])
    assert untrained_model.probabilities(texts).tolist() == [untrained_score] * 2
    assert no_documents.select(text_score(spark, untrained_model)).collect() == []
    single_class_model = fit_classifier(
        spark,
        train,
        [(generate_filler_text(n), int(untrained_score)) for n in range(40)],
    )
    assert single_class_model.probabilities(texts) == pytest.approx(
        untrained_score, abs=0.2
    )


@pytest.mark.parametrize(
    ("job", "column", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 4, 2)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, column, folds, fold
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = job(spark, sample_dir)
    eval_pdf = scores_df.join(labels_df, "doc_id").toPandas()
    assert list(eval_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % folds == fold for n in eval_pdf.doc_id
    ]
    is_correct = (eval_pdf.predicted == eval_pdf[column])[eval_pdf.held_out]
    assert (
        is_correct.mean() > 0.95
        and is_correct.groupby(eval_pdf[column]).mean().min() > 0.6
    )

    flipped_label = when(in_fold(folds, fold), 1 - col(column)).otherwise(col(column))
    labels_df.withColumn(column, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(job(spark, str(tmp_path)), scores_df)
