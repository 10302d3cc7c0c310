"""Test pipeline stages individually and end to end on a synthetic corpus covering each stage."""

import pytest

import corpus_pipeline
from boothlog.llm.tables import (
    CORPUS_SCHEMAS,
    read_corpus_table,
    materialize_to_storage,
)
from boothlog.sources.tables import table_path
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, junk, prose
from tests.made_up import create_df

FOOTER = prose(999, 12)
CLEAN_DOCS = {seed: f"{prose(seed, 200)}\n{FOOTER}" for seed in range(100)}
JUNK, FOREIGN, FOOTER_ONLY, COPY, NEAR_COPY = range(200, 205)
CASES = {
    JUNK: junk(0, 400),
    FOREIGN: replace_random_words(prose(0, 200), 200, 0),
    FOOTER_ONLY: FOOTER,
    COPY: CLEAN_DOCS[7],
    NEAR_COPY: replace_random_words(prose(8, 200), 1, 0),
}


def write_corpus(spark, corpus_dir, rows):
    tables = {
        "documents": [
            (doc_id, text, "aa", None, text and len(text) or None)
            for doc_id, text in rows
        ],
        "labels": [(doc_id, 1, 0) for doc_id in range(70)]
        + [(JUNK, 0, 0), (FOREIGN, None, None)],
    }
    for name, table_rows in tables.items():
        create_df(spark, table_rows, CORPUS_SCHEMAS[name]).write.parquet(
            table_path(corpus_dir, name)
        )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, (CLEAN_DOCS | CASES).items())
    docs = with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    expected_dtypes = docs.dtypes
    remaining_ids = set(CLEAN_DOCS | CASES)
    removed_by_stage = {}
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_storage(apply_stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == expected_dtypes
        removed_by_stage[name] = remaining_ids - {
            doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")
        }
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "quality_rules": {JUNK},
        "quality_classifier": {FOREIGN},
        "line_dedup": {FOOTER_ONLY},
        "near_dedup": {COPY, NEAR_COPY},
    }
    rows = collect_sorted_rows(docs, "text", "n_chars")
    assert sum(FOOTER in text for text, _ in rows) == 1
    assert all(len(text) == n_chars for text, n_chars in rows)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, prose(400)),
        (0, CLEAN_DOCS[0]),
        (500, prose(500, 30_000)),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*CLEAN_DOCS.items(), *edge_case_rows])
    )
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in (None, *CLEAN_DOCS, 500)
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)]], ids=["no rows", "nothing kept"])
def test_empty_corpus_produces_no_sequences(spark, tmp_path, rows):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
        )
        == []
    )
