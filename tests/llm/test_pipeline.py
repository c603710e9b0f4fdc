"""End-to-end pipeline tests, plus checks of queries and stages on empty and edge-case input."""

import inspect

import pytest
import sentencepiece

import corpus_pipeline
from haulbook.llm import queries
from haulbook.llm.batches import ARROW_BATCH_BYTES_CONF
from haulbook.llm.tables import DOCUMENT_COLUMNS, read_table
from haulbook.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edited,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES_CONF)
    clean_docs = {n: generate_text(n, 200) for n in range(40)}
    low_quality_docs = {
        n: generate_text(n, 200).upper().replace(" ", "!! ") for n in range(100, 120)
    }
    benchmark_text = generate_text(999, 25)
    duplicate_or_contaminated_docs = {
        200: clean_docs[1],
        201: edited(clean_docs[2], 1, 2),
        202: f"{generate_text(50, 150)} {benchmark_text}",
    }
    # This API key is a fake test value.
    docs_with_secrets = {
        203: f"{generate_text(51, 300)} api_key = 0123456789abcdef0123 end"
    }
    texts = (
        clean_docs
        | low_quality_docs
        | duplicate_or_contaminated_docs
        | docs_with_secrets
    )
    rows = [(n, text, "xx", "web", len(text)) for n, text in texts.items()]
    labels = [(n, int(n in clean_docs)) for n in clean_docs | low_quality_docs if n % 2]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCEPIECE_MODEL_FILE)
    )
    expected_docs = clean_docs | {
        203: f"{generate_text(51, 300)} api_key = [SECRET] end"
    }
    token_ids = {
        n: tuple(reference_tokenizer.encode(text)) for n, text in expected_docs.items()
    }
    expected = [
        (n, text, "xx", "web", len(text), token_ids[n], len(token_ids[n]))
        for n, text in expected_docs.items()
    ]
    assert_rows(
        corpus_pipeline.run(session, data_dir), [(*row, True) for row in expected]
    )
    assert session.conf.get(ARROW_BATCH_BYTES_CONF, None) is None


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_edge_case_rows(spark, tmp_path, name):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 100_000))]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "spans", "ids", "row"
    )
    result_df = STAGES[name](spark, docs_df, data_dir)
    assert (
        tuple(result_df.drop("ids", "n_tokens", "lossless").columns) == DOCUMENT_COLUMNS
    )
    is_dedup_stage = STAGES[name] is corpus_pipeline.keep_one_per_group
    assert_rows(
        result_df.select("doc_id", "text"),
        list(dict.fromkeys(rows)) if is_dedup_stage else rows,
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
