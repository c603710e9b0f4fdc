"""Tests for the quality classifier: held-out accuracy, training data selection and edge cases."""

import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import queries
from haulbook.llm.batches import HASH_MULTIPLIER, hash_words
from haulbook.llm.quality import TrainingConfig, score_quality, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import create_df, read_rows, collect_tuples

FAST_TRAINING_CONFIG = TrainingConfig(steps=1_500, bucket_bits=16)


def generate_labeled_text(seed):
    clean_text = generate_text(seed, 60)
    repetitive_text = " ".join(
        word for word in clean_text.split()[:8] for _ in range(9)
    )
    all_caps_text = clean_text.upper().replace(" ", "!! ")
    return [(repetitive_text, 0), (all_caps_text, 0), (clean_text, 1), (clean_text, 1)][
        seed % 4
    ]


def train_test_model(
    spark, labeled_ids, config=FAST_TRAINING_CONFIG, more_labels=(), partitions=3
):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *[(n, generate_labeled_text(n)[0]) for n in range(200)]],
        "label",
    )
    labels = [*[(n, generate_labeled_text(n)[1]) for n in labeled_ids], *more_labels]
    labels_df = create_df(spark, SCHEMAS["labels"], labels)
    return train_quality_model(docs_df.repartition(partitions), labels_df, config)


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark, range(60))


def test_classifies_unseen_texts(spark, model):
    unseen_rows = [(n, generate_labeled_text(n)[0]) for n in range(1_000, 1_100)]
    scores = collect_tuples(
        score_quality(documents(spark, unseen_rows), model).drop("text")
    )
    assert all((score >= 0.5) == generate_labeled_text(n)[1] for n, score in scores)


def reference_quality_score(model, text):
    def hash_ngram(ngram):
        return sum(
            ord(char) * int(HASH_MULTIPLIER) ** n
            for n, char in enumerate(ngram[::-1], 1)
        )

    def average_embeddings(hashes):
        vectors = [
            model.embeddings[
                hash_value % 2**64 >> 64 - FAST_TRAINING_CONFIG.bucket_bits
            ]
            for hash_value in hashes
        ]
        return (
            np.mean(vectors, axis=0)
            if vectors
            else np.zeros(FAST_TRAINING_CONFIG.dimensions)
        )

    word_hashes = hash_words(pa.array([text]))[0].tolist()
    starts = range(len(text) + 4 if text else 0)
    padded = f"   {text}    "
    ngram_vectors = [
        average_embeddings([hash_ngram(padded[start : start + n]) for start in starts])
        for n in (2, 3, 4)
    ]
    bigram_vector = average_embeddings(
        [second - first for first, second in pairwise(word_hashes)]
    )
    neg_logit, pos_logit = (
        average_embeddings(word_hashes) + bigram_vector + sum(ngram_vectors) / 3
    ) / 3 @ model.output + model.bias
    return math.exp(pos_logit) / (math.exp(neg_logit) + math.exp(pos_logit))


def test_scores_match_softmax_of_mean_embeddings(spark, model):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        generate_labeled_text(n)[0] for n in range(300, 304)
    ]
    scores = dict(
        collect_tuples(
            score_quality(documents(spark, enumerate(texts)), model).drop("text")
        )
    )
    expected = {n: reference_quality_score(model, text) for n, text in enumerate(texts)}
    assert scores == pytest.approx(expected, abs=1e-5)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip_labels):
        rows = [(n, generate_labeled_text(n)[0]) for n in range(40)]
        flipped_ids = {
            n for n in range(40) if flip_labels and zlib.crc32(b"%d" % n) % 3 == 1
        }
        labels = [
            (n, generate_labeled_text(n)[1] ^ (n in flipped_ids)) for n in range(40)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return sorted(collect_tuples(queries.quality_scores(spark, data_dir)))

    assert compute_scores(flip_labels=True) == compute_scores(flip_labels=False)


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    scored_rows = collect_tuples(queries.quality_scores(spark, data_dir))
    is_correct = [
        labels[doc_id] == prediction
        for doc_id, held_out, _, prediction in scored_rows
        if held_out and doc_id in labels
    ]
    assert (
        len(scored_rows) == 1_000
        and len(is_correct) > 100
        and np.mean(is_correct) > 0.97
    )


def test_scores_edge_case_rows_and_long_text_without_truncation(spark, model):
    text_with_trailing_spam = generate_text(1, 20_000) + " spam" * 200_000
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, text_with_trailing_spam)], "score")
    scores = collect_tuples(score_quality(docs_df, model).drop("text"))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002] and dict(scores)[1] < 0.5


def test_unusable_labels_and_partitioning_do_not_affect_model(spark, model):
    unusable_labels = [
        (None, 1),
        (100, None),
        (101, 7),
        (102, 0),
        (102, 1),
        (3, 1),
        (555, 1),
    ]
    retrained_model = train_test_model(
        spark, range(60), more_labels=unusable_labels, partitions=7
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 5}, {"max_bytes": 2_000}])
def test_training_sample_respects_size_limits(spark, model, bound):
    limited_model = train_test_model(
        spark, range(60), TrainingConfig(steps=100, bucket_bits=16, **bound)
    )
    assert (
        0
        < limited_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 2
    )


def test_scores_default_to_one_half_without_labels(spark):
    scored_df = score_quality(
        documents(spark, EDGE_CASE_ROWS), train_test_model(spark, [])
    )
    assert set(collect_tuples(scored_df.select("score"))) == {(0.5,)}
