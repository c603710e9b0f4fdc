"""Check phrase search and contamination detection against a Python sliding-window reference."""

import hashlib
import random
import re

import pytest

from haulbook.llm import queries
from haulbook.llm.decontamination import drop_contaminated, find_contamination
from haulbook.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, create_df, read_rows, collect_tuples

BENCHMARK_ITEM = "The quick brown fox, it jumps over the lazy dog again TODAY"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(rows, items):
    items_by_ngram = {}
    for item_id, terms in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(terms) - 9, bool(terms))):
            items_by_ngram.setdefault(tuple(terms[start : start + 10]), set()).add(
                item_id
            )
    expected = []
    for doc_id, terms in ((doc_id, words(text)) for doc_id, text in rows):
        matched_positions, matched_items = set(), set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(terms) - length + 1):
                if item_ids := items_by_ngram.get(tuple(terms[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_items))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(terms),
                len(matched_positions),
                len(matched_items),
                digest,
                bool(matched_positions),
            )
        )
    return expected


def test_matches_reference_on_edge_cases_and_tiny_vocabulary(spark, tmp_path):
    rng = random.Random(1)
    tiny_vocab_texts = [
        " ".join(rng.choices("aB", k=rng.randrange(40))) for _ in range(60)
    ]
    texts = [
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM[:40],
        f"{generate_text(1, 150_000)} {BENCHMARK_ITEM}",
        "x " * 500,
        "àé ÀÉİK",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts + tiny_vocab_texts[8:])]
    items = [
        (2, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (None, "an id"),
        (3, None),
        (4, "?!"),
        (5, "ONE"),
    ]
    items += [
        (6, "x " * 30),
        (7, "ÀÉİk"),
        (8, "àÉ"),
        *enumerate(tiny_vocab_texts[:8], 20),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=items)
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_rows(result_df.drop("n_near_items"), reference_contamination(rows, items))


def test_matches_reference_on_sample_data_with_auto_broadcast_disabled(
    spark, data_root, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = data_root / "sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = reference_contamination(
        rows, [row.values() for row in read_rows(data_dir, "benchmark")]
    )
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, data_dir).drop("n_near_items"), expected
    )


def test_reports_contaminated_passages_and_near_matches(spark):
    rows = [
        (1, "a b c d - x a b c"),
        (2, "a b extra c"),
        (3, "a far far far b far far far c"),
    ]
    items_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["benchmark"], [(7, "A b c d")]), "terms", "item"
    )
    docs_df = documents(spark, rows, "document", "position", "term", "id")
    passages = {"first": 0, "last": 3}, {"first": 5, "last": 7}
    assert sorted(
        collect_tuples(find_contamination(docs_df, items_df, window=3, slop=1))
    ) == [
        (1, 8, 7, (7,), (7,), passages),
        (2, 4, 0, (), (7,), ()),
        (3, 9, 0, (), (), ()),
    ]


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_persisted_index_supports_phrase_search(spark, tmp_path, configure, broadcasts):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    docs_df = documents(
        spark, [(1, "red old barn"), (2, "old red barn"), (3, "barn, red and old")]
    )
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    counts_df = index.summary.filter("term <> ''").select("term", "count")
    assert_rows(counts_df, [("red", 3), ("old", 3), ("barn", 3), ("and", 1)])
    phrases = [
        (1, ["red", "barn"]),
        (2, ["and"]),
        (3, ["red", "absent"]),
        (4, []),
        (5, None),
    ]
    matches_df = index.search(
        create_df(spark, "phrase int, terms array<string>", phrases), slop=1
    )
    matches_with_ids_df = matches_df.join(index.documents(), "document")
    assert_rows(
        matches_with_ids_df.select("phrase", "id", "first", "last", "exact"),
        [(1, 1, 0, 2, False), (1, 2, 1, 2, True), (2, 3, 2, 2, True)],
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (9005, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
        "source",
        "row",
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)])
    )
    assert_rows(clean_df, [(*row, "clash", "clash") for row in EDGE_CASE_ROWS])
