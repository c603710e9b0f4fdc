"""Check block-based text ids and exact deduplication against a Python dict of texts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.exact_dedup import (
    group_exact_duplicates,
    drop_exact_duplicates,
    assign_text_ids,
)
from haulbook.llm.expressions import lower_ascii
from haulbook.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows, read_rows, collect_tuples


@pytest.mark.parametrize("shelf_of", [F.xxhash64, lambda block: F.xxhash64(block) % 3])
def test_text_ids_are_unique_despite_hash_collisions(spark, many_tasks, shelf_of):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé\0", [9, 1, 1], k=rng.randrange(14))) for _ in range(400)
    ]
    docs_df = documents(spark, list(enumerate(texts)), "row", "name", "block")
    text_ids_df = assign_text_ids(docs_df, ["doc_id"], block_bytes=3, shelf_of=shelf_of)
    actual = collect_tuples(text_ids_df.select("fields.doc_id", "level", "name"))
    pairs = {(texts[doc_id], (level, name)) for doc_id, level, name in actual}
    assert len(actual) == len(texts) and len({level for _, level, _ in actual}) > 2
    assert len(pairs) == len(set(texts)) == len({text_id for _, text_id in pairs})


def test_keeps_exactly_one_row_per_text(spark):
    rows = [*EDGE_CASE_ROWS, (None, "a text without an id"), (3, "one"), (4, "ONE")]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for doc_ids in ids_by_text.values():
        canonical_id = min(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(doc_ids):
            expected.append(
                (
                    doc_id,
                    canonical_id,
                    len(doc_ids),
                    i == doc_ids.index(canonical_id),
                    "clash",
                )
            )
    docs_df = documents(spark, rows, "kept", "fields", "level")
    groups_df = group_exact_duplicates(docs_df, keep=F.min, carry=["level", "kept"])
    assert_rows(groups_df, expected)
    assert not uses_python_udf(groups_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_leaves_retained_rows_unchanged(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    retained_rows = [
        (2, None),
        (5, "ONE"),
        (5, "other"),
        (None, "no id"),
        (6, "É"),
        (7, "é"),
    ]
    duplicate_rows = [(1, ""), (4, "one"), (None, "One"), (5, "ONE"), (None, "no id")]
    docs_df = documents(
        spark, [*duplicate_rows, *retained_rows], "row", "number", "kept"
    )
    deduped_df = drop_exact_duplicates(docs_df, normalise=lower_ascii)
    assert deduped_df.columns == docs_df.columns and not uses_python_udf(deduped_df)
    assert_rows(deduped_df, documents(spark, retained_rows, "row", "number", "kept"))


def test_deduplication_handles_empty_input(spark):
    assert_rows(drop_exact_duplicates(documents(spark, [])), [])


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, long_text),
        (2, long_text),
        (3, f"{long_text}."),
        (4, f"{long_text[:-1]}."),
    ]
    groups_df = group_exact_duplicates(documents(spark, rows), block_bytes=200_000)
    assert_rows(
        groups_df, [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
    )


def test_matches_sql_on_sample_data_with_case_variants(spark, data_root, tmp_path):
    extra_rows = enumerate([None, "", "Àb", "ÀB", "àb", "àb "], -10)
    sample_rows = read_rows(data_root / "sf0.001", "documents")
    data_dir = write_corpus(tmp_path, documents=[*sample_rows, *extra_rows])
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL
    )
