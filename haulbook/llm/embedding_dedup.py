"""Cluster near-duplicate embeddings using LSH candidate pairs verified by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import to_list_array
from haulbook.llm.cross_polytope import CrossPolytopeLSH
from haulbook.llm.links import assign_components, compare_in_tiles, assign_blocks
from haulbook.operators.joins import lookup
from haulbook.session import condense, materialize
from haulbook.sources.storage import scratch_folder

BLOCK_VECTORS = 1024

_HASHED_AT_ONCE = 512


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. Pairs below the threshold are never linked, and
    ``lsh`` determines the recall for the rest. Returns one row per input row, with its key,
    ``n_links`` (the number of other rows it links to directly) and ``component_id`` (the minimum
    key in its connected component, including its own).

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions never link, and identical vectors
    always do. A row with a null key links normally, but never supplies the component ID. With
    ``label=None``, all rows are compared. The threshold is inclusive. Other columns are ignored,
    and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    df = embeddings.select(
        F.col(key).alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        (F.col(label) if label else F.lit(0)).alias("label"),
    ).withColumn("digest", F.when(_is_valid_embedding(), _embedding_digest()))

    with scratch_folder(embeddings.sparkSession, "embeddings") as scratch_dir:
        nodes = materialize(_build_lsh_nodes(df, lsh), scratch_dir)
        node_probes = nodes.select(
            "node", F.posexplode("buckets").alias("probe", "group")
        )
        is_primary = (F.col("probe") % lsh.probes == 0).alias("member")
        bucket_entries = node_probes.select(
            "group", "node", is_primary, F.lit(1).alias("weight")
        )
        block_assignments = assign_blocks(bucket_entries, BLOCK_VECTORS)
        matches = compare_in_tiles(
            block_assignments.join(
                nodes.select("node", "copies", "vector", "buckets"), "node"
            ),
            lambda members: _build_block_matcher(members, threshold, lsh.probes),
        )
        node_metadata = nodes.select("digest", "node", "copies", "first_id")
        components = assign_components(
            node_metadata, condense(matches, scratch_dir), scratch_dir
        )
        return condense(
            lookup(
                df.select("id", "digest"), components, "digest", spread_by="id"
            ).select(
                F.col("id").alias(key),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"),
            )
        )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and the vector."""
    hashes = [
        F.xxhash64(F.lit(seed), "label", "vector").cast("string") for seed in (1, 2)
    ]
    return F.unhex(F.md5(F.concat_ws(" ", *hashes)))


def _build_lsh_nodes(df: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Return one node per distinct (label, vector), with its ``buckets`` ordered by hash table."""
    buckets_per_vector = lsh.tables * lsh.probes

    def compute_buckets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vector_array, salts in batches:
            vectors = vector_array.to_numpy(zero_copy_only=False)
            dims = vector_array.value_lengths().to_numpy()
            bucket_ids = np.empty((len(vectors), buckets_per_vector), np.int64)
            for dim in np.unique(dims):
                indices = np.flatnonzero(dims == dim)
                for chunk in np.split(
                    indices, range(_HASHED_AT_ONCE, len(indices), _HASHED_AT_ONCE)
                ):
                    scaled, norms = _scale_vectors(vectors[chunk])
                    chunk_buckets = lsh.buckets(
                        scaled / norms[:, None], salts.to_numpy()[chunk]
                    )
                    bucket_ids[chunk] = chunk_buckets.reshape(
                        len(chunk), buckets_per_vector
                    )
            yield to_list_array(
                bucket_ids.ravel(), np.full(len(bucket_ids), buckets_per_vector)
            )

    nodes = (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", F.xxhash64("label").alias("salt"))
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
    )
    hashed = nodes.withColumn(
        "buckets", F.arrow_udf(compute_buckets, "array<long>")("vector", "salt")
    )
    return hashed.drop("salt").withColumn("node", F.monotonically_increasing_id())


def _build_block_matcher(
    members: Sequence, threshold: float, probes: int
) -> Callable[[Sequence, bool], np.ndarray]:
    """Return a function that verifies query rows against a bucket's members by cosine similarity.

    To avoid duplicates, a link is reported only in the first hash table that finds it.
    """

    def unpack(rows: Sequence) -> tuple[np.ndarray, ...]:
        buckets = np.stack([row.buckets for row in rows]).T.reshape(
            -1, probes, len(rows)
        )
        return (
            np.array([row.node for row in rows]),
            buckets,
            *_scale_vectors([r.vector for r in rows]),
        )

    nodes, buckets, vectors, norms = unpack(members)
    current_table = int((buckets[:, 0, 0] == members[0].group).argmax())

    def find_links(queries: Sequence, are_non_members: bool) -> np.ndarray:
        query_nodes, query_buckets, query_vectors, query_norms = unpack(queries)
        linked = query_vectors @ vectors.T / np.outer(query_norms, norms) >= threshold
        for table in range(current_table + 1 if are_non_members else current_table):
            if not linked.any():
                break
            query_probes = query_buckets[table][:, :, None]
            member_probes = buckets[table][:, None, :]
            reverse_hit = (member_probes == query_probes[0]).any(axis=0)
            if table < current_table:
                linked &= ~(
                    reverse_hit | (query_probes == member_probes[0]).any(axis=0)
                )
            else:
                linked &= ~reverse_hit | (query_nodes[:, None] < nodes)
        return linked

    return find_links


def _scale_vectors(vectors: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    stacked = np.stack(vectors)
    _, exponents = np.frexp(np.abs(stacked).max(axis=1, keepdims=True))
    scaled = np.ldexp(stacked, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))
