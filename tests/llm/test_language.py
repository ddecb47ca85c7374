"""Tests for language identification: accuracy on unseen texts, rejection and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from clumpwise.llm.language import (
    fit_language_model,
    identify_language,
    filter_identified_languages,
)
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, prose
from tests.support.compare import assert_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(table):
    rows = [(prose(n, 5 + n, lang), lang) for lang in SYLLABLES for n in range(60)]
    rows += [(prose("copy", 50), "aa")] * 200
    rows += [(None, "aa"), ("123", "digits"), (prose(1, 9), None)]
    return fit_language_model(table(rows, LABELLED_SCHEMA), max_examples=150)


def test_fit_ignores_rows_without_label_or_letters(model):
    assert model.languages == tuple(SYLLABLES)


@pytest.mark.parametrize("n_words", [2, 10, 30_000])
def test_predictions_on_unseen_texts_are_accurate_and_calibrated(model, n_words):
    labels = [lang for lang in SYLLABLES for _ in range(100 if n_words < 100 else 1)]
    texts = [prose(f"unseen {n}", n_words, lang) for n, lang in enumerate(labels)]
    predictions = model.predict(pa.table({"text": texts}))
    accuracy = np.mean(np.array(predictions["lang_pred"].to_pylist()) == labels)
    assert accuracy >= 0.97 and abs(predictions["score"].mean() - accuracy) < 0.08


def test_rejects_texts_without_letters_or_in_unknown_script(table, model):
    texts = [
        None,
        "",
        "12 + 3 = 15!",
        "😀",
        "жёлтый дом стоит у реки " * 9,
        prose("new", 20, "bb"),
    ]
    docs_df = table(list(enumerate(texts)))
    predictions = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert [row.rejected for row in predictions] == [True] * 5 + [False]
    assert predictions[4].lang_pred in SYLLABLES and predictions[5].lang_pred == "bb"
    assert_rows(
        filter_identified_languages(docs_df, model),
        docs_df.filter("doc_id = 5").collect(),
    )


def test_scores_every_edge_case_row(table, model):
    scores = [
        row.score for row in identify_language(table(EDGE_CASE_ROWS), model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert identify_language(table([]), model).count() == 0


def test_empty_training_set_predicts_undetermined(table):
    model = fit_language_model(table([], LABELLED_SCHEMA))
    result_df = identify_language(table([(1, "some words")]), model)
    assert_rows(
        result_df.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )


def test_learns_language_from_single_example(table):
    model = fit_language_model(table([(prose(0, 80), "aa")], LABELLED_SCHEMA))
    assert model.predict(pa.table({"text": [prose(1, 80)]}))["score"][0] > 0.9
