"""Tests for the corpus queries against reference SQL, brute force or held-out labels."""

import hashlib
import html
import re

import pytest

from clumpwise.llm import queries, queries_sql
from tests.llm import plain
from tests.support.compare import assert_matches_sql, assert_rows, create_duckdb_views


@pytest.fixture(scope="module")
def folder(request, data_root):
    return request.config.getoption("--tables", default=None) or str(
        data_root / "sf0.01"
    )


@pytest.fixture(scope="module")
def views(folder):
    return create_duckdb_views(folder)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.similar_embeddings, queries_sql.SIMILAR_EMBEDDINGS_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["documents", "embeddings", "benchmark"],
)
def test_query_matches_reference_sql(spark, folder, views, query, statement):
    assert_matches_sql(query(spark, folder), views, statement)


def test_language_accuracy_on_held_out_documents(spark, folder, views):
    label_query = views.sql(
        r"SELECT doc_id, if(text ~ '(?s).*\pL.*', lang, 'und') FROM documents"
    )
    labels = dict(label_query.fetchall())
    predictions = queries.document_languages(spark, folder).collect()
    correct = [
        lang_pred == labels[doc_id]
        for doc_id, held_out, lang_pred, *_ in predictions
        if held_out and labels[doc_id]
    ]
    assert len(predictions) == len(labels) and sum(correct) >= 0.99 * len(correct) > 0


def test_markov_model_beats_unigrams_on_held_out_documents(spark, folder):
    held_out_df = queries.document_likelihoods(spark, folder).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )


def test_repeated_passages_match_brute_force(spark, folder, views):
    rows = views.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (
            doc_id,
            len(data),
            repeat_mask.sum(),
            len(plain.find_true_runs(repeat_mask)),
            hashlib.sha256(data[~repeat_mask]).hexdigest(),
        )
        for (doc_id, _), (data, repeat_mask) in zip(
            rows, plain.find_repeated_bytes(rows, 50)
        )
    ]
    assert_rows(queries.repeated_passages(spark, folder), expected)


def test_packed_sequences_are_contiguous_and_nearly_full(spark, folder):
    end_offsets = {}
    for row in queries.packed_documents(spark, folder).orderBy("offset").collect():
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    assert (
        max(end_offsets.values()) <= 2048
        and len(end_offsets) <= 1.005 * sum(end_offsets.values()) / 2048 + 1
    )


def test_page_texts_match_article_elements(spark, folder, views):
    expected = []
    for page_id, url, page_html in views.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        parts = re.split(
            "<[^>]*>",
            "".join(re.findall("(?s)<article>(.*)</article>", page_html or "")),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, folder), expected)
