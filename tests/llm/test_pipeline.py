"""Tests that each corpus pipeline stage drops only the bad documents it targets."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    write_inputs,
)
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_classifiers import insulting, junk
from tripmart.llm.inputs import load_byte_vocabulary, read_input

PASSAGE = generate_text(30, 5000)
CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(200)}
BAD_DOCS_BY_STAGE = {
    "quality": {doc_id: junk(doc_id) for doc_id in range(200, 260)},
    "toxicity": {doc_id: insulting(doc_id) for doc_id in range(300, 360)},
    "near_duplicates": {
        400: CLEAN_DOCS[1],
        401: CLEAN_DOCS[1].replace("k", "K"),
        402: f"{CLEAN_DOCS[2]} more",
    },
    "decontamination": {500: f"{generate_text(50, 500)} {PASSAGE}"},
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    docs = [
        row
        for texts in (CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values())
        for row in texts.items()
    ]
    labels = [
        (
            doc_id,
            int(doc_id not in BAD_DOCS_BY_STAGE["quality"]),
            int(doc_id in BAD_DOCS_BY_STAGE["toxicity"]),
        )
        for doc_id, _ in docs
    ]
    return write_inputs(tmp_path_factory.mktemp("corpus"), docs, labels, [(0, PASSAGE)])


def test_pipeline_encodes_only_clean_documents(spark, corpus_dir):
    encode = make_tiktoken_encoder(load_byte_vocabulary())
    actual = collect_by_key(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids"
    )
    assert actual == {doc_id: encode(text) for doc_id, text in CLEAN_DOCS.items()}


@pytest.mark.parametrize("name", BAD_DOCS_BY_STAGE)
def test_stage_drops_bad_documents_despite_task_retries(spark, corpus_dir, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test.")

    docs = read_input(spark, corpus_dir, "documents")
    docs = docs.filter(docs.doc_id.isin(*CLEAN_DOCS, *BAD_DOCS_BY_STAGE[name]))
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, flaky_df, corpus_dir)
    assert collect_by_key(result_df, "doc_id", "text") == CLEAN_DOCS


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_or_drops_edge_case_rows(spark, corpus_dir, name, stage):
    rows = [*EDGE_CASE_ROWS, (None, CLEAN_DOCS[0])]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "kept", "contaminated"
    )
    result_df = stage(spark, docs, corpus_dir)
    assert result_df.columns == docs.columns + ["token_ids", "n_tokens"] * (
        name == "bpe_encoding"
    )
    actual = collect_tuples(result_df, "doc_id", "text", "score")
    assert (None, CLEAN_DOCS[0], "extra") in actual
    assert {row[:2] for row in actual} <= set(rows)
    if name in ("toxicity", "decontamination", "bpe_encoding"):
        assert sort_rows(row[:2] for row in actual) == sort_rows(rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_inputs(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "token_ids", "n_tokens"],
        0,
    )
