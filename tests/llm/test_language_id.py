import random
import zlib

import numpy as np
import pytest

from reelstar.llm import queries, subword_model
from reelstar.llm.corpus import Corpus
from reelstar.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import assert_no_shuffle, documents, make_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows

# Two synthetic languages that share a third of their syllables.
SYLLABLES = {"ka": "ka ki ku mo ra te".split(), "sh": "sho shu zen dor ra te".split()}


def generate_synthetic_text(language, seed, n_words):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_synthetic_text(language, n, 40), language)
        for n in range(150)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, None, "ka"), (1, "123", "digits"), (2, "no label", None)]
    return fit_language_model(documents(spark, rows + rows[:5] + invalid_rows))


def test_training_ignores_invalid_rows(model):
    assert model.languages == ("ka", "sh")


def test_every_edge_case_row_gets_a_valid_prediction(spark, model):
    rows = make_edge_case_rows() + [
        (300, "12 34 ?! 😀"),
        (301, generate_synthetic_text("sh", 0, 30_000)),
    ]
    result = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    expected = sort_rows(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        sort_rows((doc_id, language == "und") for doc_id, language, _, _ in result)
        == expected
    )
    assert all(
        row[2:] == (0, True) if row[1] == "und" else 0.5 <= row[2] <= 1
        for row in result
    )
    assert [row[1] for row in result if row[0] == 301] == ["sh"]


def test_prediction_uses_entire_text(spark, model):
    text = f"{generate_synthetic_text('ka', 0, 8_000)} {generate_synthetic_text('sh', 0, 16_000)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "sh"
    )


def test_confidence_is_calibrated_and_uncertain_predictions_are_rejected(spark, model):
    labels = [language for _ in range(500) for language in SYLLABLES]
    rows = [
        (n, generate_synthetic_text(language, 1000 + n, 1 + n // 2 % 3))
        for n, language in enumerate(labels)
    ]
    docs = documents(spark, [(-1, "привет мир"), *rows])
    unseen_language_row, *result = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    is_correct = np.array([row.lang_pred == labels[row.doc_id] for row in result])
    is_accepted = np.array([not row.rejected for row in result])
    assert np.mean([row.score for row in result]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert is_correct[is_accepted].mean() >= 0.95 and is_accepted.mean() > 0.7
    assert unseen_language_row.rejected


def test_subword_buckets_are_independent_of_chunk_size(monkeypatch):
    hasher = subword_model.SubwordHasher()
    text = "Ab, cdé 12 f"
    expected = np.concatenate(list(hasher.buckets(text)))
    monkeypatch.setattr(subword_model, "PIECE_CHARS", 3)
    assert np.array_equal(np.concatenate(list(hasher.buckets(text))), expected)
    assert len(expected) == 6 + 9 + 3


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), untrained)
    ) == [(1, "und", 0, True)]
    assert identify_languages(documents(spark, []), untrained).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    result = queries.language_id(spark, medium_data)
    assert_no_shuffle(result)
    rows = result.join(
        Corpus(spark, medium_data).documents.select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
