"""Tests for secret scanning against a Python regex reference, and for the model on unseen keys."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.secret_scan import (
    ALPHABET,
    SecretModel,
    build_training_samples,
    find_secrets,
    mask_spans,
    train_secret_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    write_corpus,
)
from tests.support import assert_rows, create_df, collect_tuples

# All credentials in this file are fake test values.
FRAGMENTS = [
    "password",
    "API_KEY",
    "apikey",
    "Token",
    "ſecret",
    "secret",
    "=",
    " : ",
    '"',
    "'",
    " ",
    "\n",
    "😀é",
    "AKIA",
    "MADEUP0",
    "AKIAMADEUP0MADEUP0",
    "0123abcd",
    "0123456789abcdef",
    "not.a-real_one/+",
]
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def reference_secret_spans(text):
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *[(n, generate_text(n, 200)) for n in range(100)]],
        "a",
        "draw",
    )
    return train_secret_model(build_training_samples(corpus_df))


def test_known_patterns_match_regex_reference(spark, tmp_path):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "é 0123456789abcdef" * 5_000,
        "ab" * 50_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = queries.secret_spans(spark, write_corpus(tmp_path, documents=rows))
    assert not uses_python_udf(result_df)

    expected, spans_by_doc_id = [], {}
    for doc_id, text in rows:
        spans = spans_by_doc_id[doc_id] = reference_secret_spans(text)
        counts = [
            sum(span.startswith(pattern_spec[0]) for span in spans)
            for pattern_spec in SECRET_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    actual = result_df.toArrow()
    assert_rows(actual.drop_columns(["spans", "n_random"]), expected)
    for doc_id, spans in collect_tuples(actual.select(["doc_id", "spans"])):
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", spans)
            == spans_by_doc_id[doc_id]
        )


def test_whole_match_span_starts_at_assignment_keyword(spark, model):
    docs_df = documents(spark, [(1, "é Token = '0123456789abcdef'")])
    for whole_matches, start in ((True, 2), (False, 11)):
        [spans] = (
            find_secrets(docs_df, model, whole_matches=whole_matches)
            .select("spans")
            .first()
        )
        assert list(map(tuple, spans)) == [("assign", start, 27), ("hex", 11, 27)]


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(5)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    word_lists = [generate_text(1_000 + n, 7).split() for n in range(100)]
    identifiers = [
        variant
        for words in word_lists
        for variant in ("_".join(words), "".join(words), "".join(map(str.title, words)))
    ]
    rows = [(n, f"é {token}, more") for n, token in enumerate(keys + identifiers)]
    actual_spans = dict(
        collect_tuples(
            find_secrets(documents(spark, rows, "spans"), model).drop("text")
        )
    )
    expected_spans = [
        ({"kind": "random", "start": 2, "end": 2 + len(key)},) for key in keys
    ]
    assert sum(
        actual_spans[n] == spans for n, spans in enumerate(expected_spans)
    ) >= 0.98 * len(keys)
    assert not any(actual_spans[len(keys) + n] for n in range(len(identifiers)))


def test_masks_short_keys_but_not_short_identifiers(spark, model):
    # These keys are fake test values.
    rng = random.Random(6)
    lengths = [*range(12, 20)] * 50
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=length)) for length in lengths
    ]
    identifier_specs = [
        (generate_text(2_000 + n, 12).split(), length)
        for n, length in enumerate(lengths)
    ]
    identifiers = [
        variant[:length]
        for words, length in identifier_specs
        for variant in ("_".join(words), "".join(words), "".join(map(str.title, words)))
    ]
    rows = [(n, f"é {token}, more") for n, token in enumerate(keys + identifiers)]
    secrets_df = find_secrets(documents(spark, rows), model)
    masked_texts = dict(
        collect_tuples(
            secrets_df.select("doc_id", mask_spans(F.col("text"), F.col("spans"), "#"))
        )
    )
    assert sum(masked_texts[n] == "é #, more" for n in range(len(keys))) >= 0.98 * len(
        keys
    )
    assert all(masked_texts[n] == text for n, text in rows[len(keys) :])


def test_short_tokens_require_same_total_bits_as_long_tokens(spark, model):
    constant_model = SecretModel((1.25,) * len(model.ratios))
    secrets_df = find_secrets(
        documents(spark, [(n, "x" * n) for n in range(10, 22)]), constant_model
    )
    assert_rows(
        secrets_df.select("doc_id", F.size("spans")),
        [(n, int(n >= 16)) for n in range(10, 22)],
    )


def test_log_ratio_matches_reference_markov_chains(spark):
    rng = random.Random(5)
    samples = {
        True: ["".join(rng.choices(ALPHABET, k=30)) for _ in range(100)],
        False: [*generate_text(1, 400).split(), "two.parts"],
    }

    def extract_bigrams(token):
        runs = re.findall("[A-Za-z0-9+/_-]+", token)
        return [bigram for run in runs for bigram in pairwise(f"^{run}")]

    def log_likelihood(token, label):
        bigram_counts = Counter(
            bigram for sample in samples[label] for bigram in extract_bigrams(sample)
        )
        prev_counts, next_counts = (
            Counter(bigram[i] for bigram in bigram_counts.elements()) for i in (0, 1)
        )
        num_states, total = len(ALPHABET) + 1, 0.0
        for prev_char, next_char in extract_bigrams(token):
            prior = (next_counts[next_char] + 1) / (bigram_counts.total() + num_states)
            total += math.log2(
                (bigram_counts[prev_char, next_char] + num_states * prior)
                / (prev_counts[prev_char] + num_states)
            )
        return total

    labeled_rows = [
        (token, label) for label, tokens in samples.items() for token in tokens
    ]
    trained_model = train_secret_model(
        create_df(spark, "token string, is_secret boolean", labeled_rows)
    )
    tokens = ["x", "badefigolu", "Zk3+9q/Lm_0-", "né.ver"]
    tokens_df = create_df(spark, "token string", [(token,) for token in tokens])
    actual = dict(
        collect_tuples(
            tokens_df.select("token", trained_model.log_ratio(F.col("token")))
        )
    )
    expected = {
        token: (log_likelihood(token, True) - log_likelihood(token, False)) / len(token)
        for token in tokens
    }
    assert actual == pytest.approx(expected, abs=1e-4)


def test_training_labels_determine_log_ratio(spark):
    samples = [
        ("ab" * 30, True),
        ("aabb" * 15, False),
        (None, True),
        ("x", None),
        ("é", False),
    ]
    labeled_df = create_df(spark, "token string, is_secret boolean", samples * 20)
    model, single_class_model = map(
        train_secret_model, (labeled_df, labeled_df.filter("is_secret"))
    )
    tokens_df = create_df(spark, "token string", [("ba" * 12,), ("bbaa" * 6,), ("",)])
    ratios = collect_tuples(
        tokens_df.select(
            *[m.log_ratio(F.col("token")) for m in (model, single_class_model)]
        )
    )
    assert ratios[0][0] > 0.5 > -0.5 > ratios[1][0]
    assert ratios[2][0] == 0 and {ratio for _, ratio in ratios} == {0}


def test_masking_merges_overlapping_spans(spark, model):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "0123456789abcdef": "#",
        "😀 token = 'zz.0123456789abcdef.zz' e AKIAMADEUP0MADEUP0.": "😀 token = '#' e #.",
        "é 0123456789abcdef" * 3_000: "é #" * 3_000,
    }
    secrets_df = find_secrets(documents(spark, list(enumerate(cases))), model)
    masked_df = secrets_df.select(
        "doc_id", mask_spans(F.col("text"), F.col("spans"), "#")
    )
    assert_rows(masked_df, list(enumerate(cases.values())))
