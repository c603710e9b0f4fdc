"""Check embedding clusters against all-pairs cosine similarity."""

import numpy as np

from haulbook.llm import embedding_dedup, queries
from haulbook.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from haulbook.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import (
    reference_connected_components,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, create_df, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_pairs_with_cosine(cosine, num_pairs, dim):
    rng = np.random.default_rng([dim, round(cosine * 1e6)])
    base, orthogonal = l2_normalize(rng.normal(size=(2, num_pairs, dim)))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(16))
    assert np.array_equal(matrix @ matrix.T, 16 * np.eye(16)) and set(matrix.flat) == {
        -1,
        1,
    }


def test_multiprobe_improves_recall_without_colliding_dissimilar_vectors():
    def collision_rate(cosine, probes):
        lsh = CrossPolytopeLSH(tables=1, probes=probes)
        salts = np.zeros(2_000, np.int64)
        left_buckets, right_buckets = (
            lsh.buckets(side, salts)
            for side in generate_pairs_with_cosine(cosine, 2_000, 64)
        )
        return (left_buckets == right_buckets[:, :, :1]).any(axis=(1, 2)).mean()

    assert (
        collision_rate(0.98, 3) > 1.3 * collision_rate(0.98, 1)
        and collision_rate(0.2, 3) == 0
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    pairs = [
        generate_pairs_with_cosine(cos, 300, dim)
        for cos in (0.98001, 0.97999)
        for dim in (24, 64, 300)
    ]
    vectors = [vector.tolist() for pair in pairs for side in pair for vector in side]
    df = create_df(
        spark, SCHEMA, [(n, vector, None) for n, vector in enumerate(vectors)]
    )
    degrees = [
        row[1] for row in sorted(collect_tuples(cluster_embeddings(df, label=None)))
    ]
    assert (
        max(degrees) == 1
        and np.mean(degrees[:1_800]) > 0.99
        and not any(degrees[1_800:])
    )


def test_splits_oversized_bucket_and_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=64) + 0.04 * rng.normal(size=(200, 64))
    basis = generate_pairs_with_cosine(0, 1, 64)
    arc = [
        np.cos(angle) * basis[0] + np.sin(angle) * basis[1]
        for angle in np.arange(30) * 0.11
    ]
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:20],
            3 * dense_cluster[:5],
            *arc,
            rng.normal(size=(40, 64)),
        ]
    )
    ids, labels = rng.permutation(len(vectors)).tolist(), [
        int(n % 7 == 0) for n in range(200)
    ]
    labels += [0] * (len(vectors) - 200)
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    components = reference_connected_components(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.98
    )
    df = create_df(spark, SCHEMA, list(zip(ids, vectors.tolist(), labels)))
    result_df = cluster_embeddings(
        with_conflicting_columns(df, "id", "vector", "node", "n_links")
    )
    assert_rows(
        result_df, [(vec_id, *component) for vec_id, component in zip(ids, components)]
    )


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (None, [1e38, 2e38], 1)]
    rows += [(30, [1e-40, 2e-40], 1)]
    expected += [(31, 3, 30, False)] * 2 + [(None, 3, 30, False), (30, 3, 30, True)]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    assert_rows(queries.near_duplicate_embeddings(spark, data_dir), expected)


def test_cosine_threshold_is_inclusive(spark):
    # Each vector has 64 equal components, 63 of them shared, so the cosine has no rounding error.
    df = create_df(
        spark, SCHEMA, [(1, [1.0] * 64 + [0.0], 0), (2, [0.0] + [1.0] * 64, 0)]
    )
    assert_rows(cluster_embeddings(df, 63 / 64), [(1, 1, 1), (2, 1, 1)])
