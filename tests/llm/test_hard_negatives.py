"""Check packed inner products against Python integers, and negative mining against brute force."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.hard_negatives import MiningConfig, mine_hard_negatives
from haulbook.llm.packed_products import (
    PackedVectors,
    inner_product_bound,
    iter_inner_products,
)
from haulbook.llm.queries_sql import HARD_NEGATIVES_SQL
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def vectors_within(limit):
    component = st.integers(-limit, limit) | st.sampled_from([-limit, 0, limit])
    return st.lists(st.lists(component, min_size=3, max_size=3), max_size=40)


def dot(left, right):
    return sum(a * b for a, b in zip(left, right))


def reference_hard_negatives(rows, is_anchor, config):
    points = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    points = [point for point in points if dot(point[1], point[1]) < 2**63]
    expected = []
    for anchor in (point for point in points if is_anchor(point[0])):
        candidates = [
            (dot(anchor[1], point[1]), point[0], point[2])
            for point in points
            if point is not anchor
        ]
        candidates.sort(key=lambda c: (-c[0], c[1] is None, c[1] or 0))
        for positive_score, positive_id, _ in [
            c for c in candidates if c[2] == anchor[2]
        ][: config.positives]:
            score_range = range(
                config.low_percent * positive_score,
                config.high_percent * positive_score + 1,
            )
            negatives = [
                c for c in candidates if c[2] != anchor[2] and 100 * c[0] in score_range
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[: config.negatives], 1
            ):
                expected.append(
                    (
                        anchor[0],
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return expected


BOUNDED_VECTORS = st.sampled_from([0, 1, 256, 40_000, 1_753_413_056]).flatmap(
    vectors_within
)


@given(BOUNDED_VECTORS, BOUNDED_VECTORS)
def test_packed_scores_are_exact_at_any_bit_width(anchors, vectors):
    matrices = (np.array(rows, np.int64).reshape(-1, 3) for rows in (anchors, vectors))
    actual = [scores.tolist() for scores in iter_inner_products(*matrices)]
    assert actual == [[dot(anchor, vector) for vector in vectors] for anchor in anchors]


def test_packs_three_unit_vectors_per_word():
    vectors = np.random.default_rng(1).normal(size=(50, 64))
    quantized = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]
    ).astype(np.int64)
    assert (
        PackedVectors(quantized, inner_product_bound(quantized, quantized)).fields == 3
    )


@pytest.mark.parametrize("block_values", [1 << 21, 300])
def test_handles_ties_and_edge_cases_at_any_block_size(spark, block_values):
    rng = random.Random(2)
    component_values = [-0.5, -0.001, 0, 0.25, 0.5, 1]
    labels = "aaaabc"
    rows = [
        (n, rng.choices(component_values, k=3), rng.choice(labels)) for n in range(150)
    ]
    rows += [
        *rows[:6],
        *[(None, *row[1:]) for row in rows[:9]],
        (153, [1, 1, 1], "alone"),
    ]
    edge_case_vectors = [
        None,
        [],
        [1],
        [1, 0, 0, 9],
        [None, 1],
        [math.nan],
        [math.inf],
        [1e30],
        [1e7, 1e6],
    ]
    rows += [(300 + 3 * n, vector, "b") for n, vector in enumerate(edge_case_vectors)]
    rows += [
        (600, [1, 1, 1], None),
        (601, [9e6], "b"),
        (602, [5e6], "c"),
        (603, [1e7, 1e7], "c"),
    ]
    config = MiningConfig(positives=3, negatives=4, block_values=block_values)
    df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "row", "id", "vector", "rank", "is_anchor"
    )
    result_df = mine_hard_negatives(df, F.col("vec_id") % 3 == 0, config)
    expected = reference_hard_negatives(
        rows, lambda vec_id: vec_id is not None and vec_id % 3 == 0, config
    )
    assert max(row[-1] for row in expected) > 2**61
    assert_rows(result_df, expected)


def test_handles_skewed_labels(spark):
    rng = random.Random(3)
    labels = ["large" if n % 3 == 0 else str(rng.randrange(90)) for n in range(400)]
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(4)], label)
        for n, label in enumerate(labels)
    ]
    result_df = mine_hard_negatives(
        create_df(spark, SCHEMA, rows), F.col("vec_id") % 4 == 0
    )
    assert_rows(
        result_df,
        reference_hard_negatives(rows, lambda vec_id: vec_id % 4 == 0, MiningConfig()),
    )


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29}
    rows = [(0, [1.0], "a"), *[(n, [float(x)], "ab"[n > 1]) for n, x in scores.items()]]
    result_df = mine_hard_negatives(
        create_df(spark, SCHEMA, rows), F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert_rows(result_df, [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30)])


def test_matches_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert assert_matches_sql(
        queries.hard_negatives(spark, data_dir), data_dir, HARD_NEGATIVES_SQL
    )
