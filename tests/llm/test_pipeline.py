"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from clumpwise.sources.scratch import store
from clumpwise.sources.tables import read_table
from tests.llm.samples import (
    SYLLABLES,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
CLEAN_DOCS = {
    doc_id: (prose(doc_id, 120, lang), lang)
    for doc_id, lang in enumerate(15 * list(SYLLABLES))
}
PASSAGE = " ".join(CLEAN_DOCS[3][0].split()[20:80])
QUESTION = prose("question", 25)
DIRTY_DOCS = {
    100: (None, "aa"),
    101: ("4711", None),
    102: CLEAN_DOCS[0],
    103: (apply_random_edits(CLEAN_DOCS[1][0], 0, 1), "bb"),
    104: (f"{prose('before', 70)}|{PASSAGE}|{prose('after', 70)}", "aa"),
    105: (f"{prose('around', 100)} {QUESTION}", "aa"),
    106: (prose("very long", 5_000), None),
    None: (prose("no id", 50), "aa"),
}


def write_tables(folder, docs):
    rows = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, (text, lang) in docs
    ]
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    folder = write_tables(
        tmp_path, [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (5, CLEAN_DOCS[5])]
    )
    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    input_dtypes = docs_df.dtypes
    remaining_ids = {*CLEAN_DOCS, *DIRTY_DOCS}
    dropped_ids = []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = store(stage(spark, docs_df, folder))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        dropped_ids.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_ids[-1]

    assert dropped_ids == [{100, 101}, {102, 103}, set(), {105}] and len(rows) == len(
        remaining_ids
    )
    for row in rows:
        text = (CLEAN_DOCS | DIRTY_DOCS)[row.doc_id][0]
        assert row.text == (text.replace(PASSAGE, "") if row.doc_id == 104 else text)
        assert row.n_chars == len(row.text)
    pieces = pack_stage(spark, docs_df, folder).collect()
    assert {row.doc_id for row in pieces} == remaining_ids
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in pieces
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
