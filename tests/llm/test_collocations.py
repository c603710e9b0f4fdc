"""Check rolled-up n-gram counts against per-length counting, and scores against Python integers."""

import random
import re
from collections import Counter

import pytest

from haulbook.llm import collocations, queries
from haulbook.llm.collocations import count_phrases, find_collocations
from haulbook.llm.queries_sql import PHRASE_COLLOCATIONS_SQL
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMAS, lower, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df


def generate_rows():
    rng = random.Random(3)
    parts = [*"abcDéÉ,\t\x0b", "new York", "on the other hand it", "x x x", ".\n"]
    texts = (" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(150))
    rows = [
        (n, text, rng.choice(["en", "pt", "und", None])) for n, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[:5],
        *[(*row, "") for row in EDGE_CASE_ROWS],
        (1, "z y " * 50_000 + "end", "xx"),
    ]


def reference_ngram_counts(rows, max_length):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_length + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    return counts


def reference_collocations(rows, max_length, min_count, nested_percent, top_k):
    counts = reference_ngram_counts(rows, max_length)
    scored = []
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, words), freq in candidates.items():
        phrase, total = " ".join(words), counts[lang, ()]
        containing_counts = [
            count
            for (other_lang, other_words), count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        ]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * freq * total // (split[0] * split[1])
        )
        if 100 * max(containing_counts, default=0) < nested_percent * freq:
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    ranks, expected = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        expected += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return expected


@pytest.fixture
def docs(spark):
    df = create_df(spark, SCHEMAS["documents"], generate_rows())
    return with_conflicting_columns(df, "count", "word", "number", "rank")


def test_prefix_rollup_matches_ngram_counts_for_all_lengths(docs, many_tasks):
    counts = reference_ngram_counts(generate_rows(), 5).items()
    expected = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts if n >= 2
    ]
    assert_rows(count_phrases(docs, min_count=2), expected)


@pytest.mark.parametrize(
    "longest, min_count, percent, top", [(5, 4, 100, 40), (3, 3, 60, 1_000)]
)
def test_ranks_splits_and_nested_phrases_match_reference(
    docs, longest, min_count, percent, top
):
    result_df = find_collocations(
        docs, longest=longest, min_count=min_count, nested_percent=percent, top=top
    )
    assert_rows(
        result_df,
        reference_collocations(generate_rows(), longest, min_count, percent, top),
    )


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    freq = 10**14 - 1
    left = 10**14
    right = 10**15
    total = 10**17
    counts = [
        ("en", "", 0, total),
        ("en", "p", 1, left),
        ("en", "q", 1, right),
        ("en", "p q", 2, freq),
    ]
    counts_df = create_df(
        spark, "lang string, phrase string, length int, count long", counts
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_, **__: counts_df)
    assert_rows(
        find_collocations(counts_df),
        [("en", 1, "p q", freq, left, right, total, 99_999)],
    )


def test_matches_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.phrase_collocations(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, PHRASE_COLLOCATIONS_SQL)
