"""Tests for Viterbi decoding and for language identification on mixed, edge-case and held-out texts."""

import numpy as np
import pytest

from daycast.llm import jobs, language
from daycast.llm.arrays import lengths_to_offsets
from daycast.llm.frames import read_table
from daycast.llm.language import identify_languages, train_language_model
from daycast.llm.viterbi import decode_spans
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, table

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"north": "aeiklmnst", "south": "aoubdglrs", "east": "абвгдежзи"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 300, alphabet, 400), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    rows += [(None, "west"), ("unlabelled", None), ("", "south")]
    return train_language_model(table(spark, rows, text=str, lang=str))


def compute_best_path_score(scores, penalty):
    best_scores = np.zeros(scores.shape[1])
    for emission_scores in scores:
        best_scores = (
            np.maximum(best_scores, best_scores.max() - penalty) + emission_scores
        )
    return best_scores.max()


@pytest.mark.parametrize("penalty", [0, 7, 40, 100_000])
def test_decoded_spans_match_reference_viterbi_score(penalty):
    offsets = lengths_to_offsets([0, 1, 63, 64, 0, 65, 1500, 2, 0])
    scores = np.random.default_rng(penalty).integers(-9, 1, (offsets[-1], 3), np.int32)
    span_starts, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff([*span_starts, len(scores)]))
    for start, stop in zip(offsets, offsets[1:]):
        doc_path = path[start:stop]
        path_score = scores[
            np.arange(start, stop), doc_path
        ].sum() - penalty * np.count_nonzero(np.diff(doc_path))
        assert path_score == compute_best_path_score(scores[start:stop], penalty)


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    segments = [
        (lang, generate_text(9, num_words, ALPHABETS[lang], 400))
        for lang, num_words in (("south", 12), ("north", 40), ("east", 1))
    ]
    text = "🙂 " + ". ".join(segment for _, segment in segments).upper()
    noisy_text = " ".join([segments[1][1], "odd", segments[1][1]])
    mixed_row, noisy_row = (
        identify_languages(
            make_documents_df(spark, [(1, text), (2, noisy_text)]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (span.lang, text[span.start : span.stop].lower()) for span in mixed_row.spans
    ] == segments
    assert (mixed_row.lang, mixed_row.score) == (
        "north",
        pytest.approx(40 / 53, abs=0.05),
    )
    assert [span.lang for span in noisy_row.spans] == ["north"]


def test_edge_case_rows_with_letters_get_known_language(spark, odd_documents, model):
    unknown_script_df = make_documents_df(spark, [(10, "ελληνικά")])
    predictions = identify_languages(
        odd_documents.unionByName(unknown_script_df, True), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and model.languages == [
        "south",
        "east",
        "north",
    ]
    assert [row[1:] for row in predictions if row.lang not in ALPHABETS] == [
        ("und", 0.0, [])
    ] * 5
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row[1:3] for row in predictions if row.doc_id == 10] == [
        ("south", pytest.approx(1 / 3))
    ]


def test_untrained_model_returns_undetermined_language(spark, no_documents):
    untrained_model = train_language_model(table(spark, [], text=str, lang=str))
    assert (
        identify_languages(make_documents_df(spark, [(1, "words")]), untrained_model)
        .first()
        .lang
        == "und"
    )
    assert identify_languages(no_documents, untrained_model).collect() == []


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            table(spark, [("text", lang) for lang in "abc"], text=str, lang=str)
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out_pdf = (
        predictions_df.where("held_out").select("lang", "lang_pred").toPandas()
    )
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.96
    )
