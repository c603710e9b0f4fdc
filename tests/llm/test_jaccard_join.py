"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import pytest

from haulbook.llm import jaccard_join, queries
from haulbook.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    reference_connected_components,
    reference_shingles,
    generate_text,
)
from tests.support import assert_rows, read_rows


def reference_jaccard_join(rows, shingle_size, threshold_percent):
    shingle_sets = [reference_shingles(text, shingle_size) for _, text in rows]

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = reference_connected_components(
        [doc_id for doc_id, _ in rows], is_similar
    )
    return [
        (row[0], len(shingles), *component)
        for row, shingles, component in zip(rows, shingle_sets, components)
    ]


def build_edge_case_corpus():
    """Build rows covering similarity edge cases.

    Includes a large near-duplicate cluster, a transitive chain, a shared passage, similarities
    exactly at the threshold, and very short and very long texts.
    """
    chain_words = generate_text(2, 400).split()
    unique_words = [f"w{n}" for n in range(102)]
    long_text = generate_text(4, 90_000)
    texts = [edited(generate_text(1, 150), n, n % 5) for n in range(120)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    texts += [f"{generate_text(3, 120)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [" ".join(unique_words[:size]) for size in (102, 92, 91, 82, 12, 11)]
    texts += [long_text, edited(long_text, 1, 50)]
    texts += ["ONE", "one two", "One\ttwo ", "two one", "x " * 9, "x x x"]
    return [
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 150)),
        *zip(range(len(texts), 0, -1), texts),
    ]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_counts_each_similar_pair_exactly_once(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 2_000)
    docs_df = documents(
        spark, build_edge_case_corpus(), "id", "source", "node", "group", "size"
    )
    clusters_df = cluster_by_jaccard(docs_df, width, percent / 100).drop(
        "fingerprint", "representative"
    )
    assert_rows(
        clusters_df, reference_jaccard_join(build_edge_case_corpus(), width, percent)
    )


def test_sample_data_matches_reference_with_broadcast_disabled(
    spark, data_root, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = data_root / "sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    result_df = queries.near_duplicate_documents(spark, data_dir)
    actual_df = result_df.select("doc_id", "n_shingles", "n_links", "component_id")
    assert_rows(actual_df, reference_jaccard_join(rows, 3, 90))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    duplicates = [
        (7, edited(text, 1, 1)),
        (5, text),
        (5, text),
        (None, text),
        (6, text.upper()),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates], "row", "fingerprint")
    )
    assert_rows(
        deduplicated_df.drop("row", "fingerprint"),
        [*dict.fromkeys(EDGE_CASE_ROWS), (5, text)],
    )


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(ValueError):
        cluster_by_jaccard(documents(spark, []), width, threshold)
