"""Tests for the unigram and context-mixing language models.

Unigram scores are compared with reference counts. The mixing model is checked for a valid
probability distribution and evaluated on held-out text.
"""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import queries
from haulbook.llm.context_mixing import Mixer, extract_events, train_mixing_model
from haulbook.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
    write_corpus,
)
from tests.support import create_df, collect_tuples

TRAINING_ROWS = [*EDGE_CASE_ROWS, *[(n, generate_text(n, 150)) for n in range(100)]]
HELD_OUT_TEXTS = pa.array([generate_text(n, 150) for n in range(500, 520)])


def tokens(text):
    return [*split_on_whitespace(text), None]


def reference_unigram_scores(training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, token_counts in (
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in rows
    ):
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr), strict=True
    ):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-10
        )


def steps(text):
    data = b"\xfe" * 4 + b" ".join((text or "").encode().lower().split()) + b"\xff"
    for pos in range(4, len(data)):
        contexts = [
            b"",
            data[pos - 3 : pos - 1],
            *(data[pos - order : pos] for order in range(1, 5)),
        ]
        bits = f"{data[pos]:08b}"
        for n, bit in enumerate(bits):
            yield [(*context, bits[:n]) for context in enumerate(contexts)], int(bit)


def bit_counts(training_texts):
    return Counter(
        (context, bit)
        for text in training_texts
        for contexts, bit in steps(text)
        for context in contexts
    )


def reference_uniform_mixture_costs(training_texts, texts):
    counts = bit_counts(training_texts)

    def compute_bit_cost(contexts, bit):
        odds = [
            (counts[context, 1 - bit] + 0.25) / (counts[context, bit] + 0.25)
            for context in contexts
        ]
        return math.log2(1 + math.prod(odds) ** (1 / len(odds)))

    return [
        math.fsum(compute_bit_cost(*step) for step in steps(text)) for text in texts
    ]


def reference_gated_mixture_costs(training_texts, texts, mixer):
    counts = bit_counts(training_texts)
    weights = mixer.weights.reshape(6, 6, 6, 2, 5)
    corrections = mixer.corrections.reshape(256, -1)

    def compute_bit_cost(contexts, bit):
        context_counts = [
            (counts[context, 0], counts[context, 1]) for context in contexts
        ]
        order3_bucket, order4_bucket = (
            sum(sum(pair) >= n for n in (1, 2, 4, 16, 256))
            for pair in context_counts[-2:]
        )
        _, history, bit_prefix = contexts[-1]
        word_offset = len(history.replace(b"\xfe", b" ").rpartition(b" ")[2])
        selected_weights = weights[
            :, order4_bucket, order3_bucket, int(0 in context_counts[-1]), word_offset
        ]
        logits = [
            math.log((ones + 0.25) / (zeros + 0.25)) for zeros, ones in context_counts
        ]
        mixed_logit = min(max(np.dot(selected_weights, logits), -16), 16)
        corrected_logit = mixed_logit + np.interp(
            mixed_logit, range(-16, 20, 2), corrections[int(f"1{bit_prefix}", 2)]
        )
        return math.log2(1 + math.exp(-corrected_logit if bit else corrected_logit))

    return [
        math.fsum(compute_bit_cost(*step) for step in steps(text)) for text in texts
    ]


def compute_text_costs(spark, model, texts, **options):
    """Return each text's cost in bits and the number of bytes encoded."""
    scored_df = score_texts(documents(spark, list(enumerate(texts))), model, **options)
    scored_table = scored_df.toArrow().sort_by("doc_id")
    bits = scored_table["score"].to_numpy() / -math.log10(2)
    return bits, bits / scored_table["bits_per_byte"].to_numpy()


def with_uniform_mixer(model):
    return replace(model, mixing=replace(model.mixing, mixer=Mixer()))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS, "key", "count"))


def test_query_excludes_held_out_fold_from_training(spark, tmp_path):
    rows = [*TRAINING_ROWS, (5_000, generate_text(7, 200_000))]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    training_rows = [row for row in rows if row[0] not in held_out_ids]
    result_df = queries.language_scores(spark, write_corpus(tmp_path, documents=rows))
    actual = collect_tuples(
        result_df.select("doc_id", "n_tokens", "n_known", "base_score")
    )
    assert_close(actual, reference_unigram_scores(training_rows, rows))
    num_train_tokens = sum(len(tokens(text)) for _, text in training_rows)
    for row in result_df.collect():
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            num_train_tokens,
        )
        assert -math.inf < row.score < 0 < row.bits_per_byte


def test_rare_word_join_matches_reference_counts(spark, model):
    rows = [*EDGE_CASE_ROWS, *enumerate(HELD_OUT_TEXTS.to_pylist())]
    scored_df = score_texts(
        documents(spark, rows, "row", "score"), model, frequent_words=20
    )
    assert_close(
        collect_tuples(scored_df.drop("score", "bits_per_byte")),
        reference_unigram_scores(TRAINING_ROWS, rows),
    )


def test_next_byte_probabilities_sum_to_one(spark, model):
    events = extract_events(pa.array(["tion ver", "\x01\x02\x03\x04"]))[0].tolist()
    next_byte_keys = [
        [event >> 8 << 8 | byte for byte in range(256)] for event in events
    ]
    keys_df = create_df(
        spark, "key long", [(key,) for keys in next_byte_keys for key in keys]
    )
    costs = dict(model.mixing.costs(keys_df).collect())
    for keys in next_byte_keys:
        assert sum(2 ** -costs[key] for key in keys) == pytest.approx(1)


def test_trained_mixer_beats_uniform_on_held_out_text_and_penalizes_gibberish(
    spark, model
):
    def compute_bits_per_byte(model, texts):
        bits, lengths = compute_text_costs(spark, model, texts)
        return bits.sum() / lengths.sum()

    texts = HELD_OUT_TEXTS.to_pylist()
    trained_bpb = compute_bits_per_byte(model, texts)
    assert (
        compute_bits_per_byte(model, [text[::-1] for text in texts]) > 2 * trained_bpb
    )
    assert trained_bpb < 2.2 and trained_bpb < 0.95 * compute_bits_per_byte(
        with_uniform_mixer(model), texts
    )


def test_trained_mixer_matches_bit_by_bit_reference(spark, model):
    texts = [
        None,
        generate_text(900, 60),
        generate_text(901, 20)[::-1].upper(),
        EDGE_CASE_ROWS[-1][1],
    ]
    expected = reference_gated_mixture_costs(
        [text for _, text in TRAINING_ROWS], texts, model.mixing.mixer
    )
    assert compute_text_costs(spark, model, texts)[0] == pytest.approx(
        expected, rel=1e-5
    )


def test_costs_do_not_depend_on_memory_limits_or_partitioning(spark, model):
    repartitioned_df = documents(spark, TRAINING_ROWS[::-1]).repartition(5)
    low_memory_model = replace(
        model, mixing=train_mixing_model(repartitioned_df, frequent_counters=300)
    )
    assert model.mixing.tail.isEmpty() and not low_memory_model.mixing.tail.isEmpty()
    actual = compute_text_costs(
        spark, low_memory_model, HELD_OUT_TEXTS.to_pylist(), frequent_events=1_000
    )[0]
    assert actual == pytest.approx(
        compute_text_costs(spark, model, HELD_OUT_TEXTS.to_pylist())[0], rel=1e-9
    )


def test_counts_are_tracked_per_context(spark, model):
    # Synthetic random text produces many contexts that occur only once.
    random_text = random.Random(1).randbytes(1_500).decode("latin-1")
    training_texts = [random_text[:1_000], generate_text(1, 200), "", None]
    mixing_model = train_mixing_model(
        documents(spark, list(enumerate(training_texts))), frequent_counters=0
    )
    texts = [*training_texts, random_text[1_000:], generate_text(2, 50)]
    uniform_model = with_uniform_mixer(replace(model, mixing=mixing_model))
    actual = compute_text_costs(spark, uniform_model, texts, frequent_events=0)[0]
    assert actual == pytest.approx(
        reference_uniform_mixture_costs(training_texts, texts), rel=1e-6
    )


def test_unseen_contexts_do_not_collide_with_trained_contexts(spark, model):
    # These synthetic texts use only bytes absent from training, so their costs should be equal.
    rng = random.Random(2)
    texts = [bytes(rng.choices(range(0x10, 0x18), k=50)).decode() for _ in range(30)]
    assert np.ptp(compute_text_costs(spark, model, texts)[0]) < 1e-9


def test_untrained_model_predicts_uniform_distribution(spark):
    untrained_model = train_language_model(documents(spark, []))
    scored_df = score_texts(documents(spark, [(1, "A  b")]), untrained_model)
    assert_close(collect_tuples(scored_df), [(1, 3, 0, 0.0, -32 * math.log10(2), 8.0)])
