"""Connected components and shortest-path distances for undirected graphs of ``(a, b)`` edges.

Both operators contract the graph with aggregations and joins, using the same algorithm at any
scale. A long chain takes a logarithmic number of iterations, and a high-degree node is never
confined to one task. Each iteration is checkpointed to shared storage, which truncates lineage and
tolerates executor loss.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import lookup, semi_join, anti_join
from haulbook.session import condense
from haulbook.sources.storage import scratch_folder


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Return each non-isolated ``node`` with its ``origin``, the smallest node in its component.

    Each iteration reseeds a hash and merges every node into the lowest-hashed node within two hops
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018),
    so a star of any size takes one iteration. The result is materialized, under ``folder`` if
    given.
    """
    with scratch_folder(edges.sparkSession, "groups") as scratch_dir:
        remaining_edges = condense(_deduplicate_edges(edges), scratch_dir)
        label_maps = []
        for seed in itertools.count():
            label_maps.append(
                condense(_min_label_within_two_hops(remaining_edges, seed), scratch_dir)
            )
            contracted = _relabel(
                _relabel(remaining_edges, "a", label_maps[-1]), "b", label_maps[-1]
            )
            remaining_edges = condense(_deduplicate_edges(contracted), scratch_dir)
            if remaining_edges.isEmpty():
                break

        labels = label_maps.pop()
        for label_map in reversed(label_maps):
            labels = condense(_relabel(label_map, "label", labels), scratch_dir)
        origins = labels.groupBy("label").agg(F.min("node").alias("origin"))
        components = lookup(labels, origins, "label", "inner").select("node", "origin")
        return condense(components, folder)


def add_hops_from_origin(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``hops``, the shortest distance to the origin, to :func:`connected_components` output.

    Nodes of degree one or two are iteratively contracted and replaced with weighted shortcuts (the
    rake and compress steps of Miller and Reif, 1985). Distances are then propagated through the
    remaining core, and the contracted nodes are restored in reverse order.
    """
    with scratch_folder(edges.sparkSession, "hops") as scratch_dir:
        origins = components.filter(F.col("node") == F.col("origin")).select("node")
        arcs = condense(
            _to_bidirectional_arcs(
                _deduplicate_edges(edges).withColumn("length", F.lit(1))
            ),
            scratch_dir,
        )
        contractions = []
        for seed in itertools.count():
            removed_arcs = condense(
                _select_contractible_arcs(arcs, origins, seed), scratch_dir
            )
            if removed_arcs.isEmpty():
                break
            contractions.append(removed_arcs)
            arcs = condense(_contract_nodes(arcs, removed_arcs), scratch_dir)

        # Each iteration appends only new or improved distances to this directory.
        distances_dir = f"{scratch_dir}/distances"
        frontier = condense(origins.withColumn("hops", F.lit(0)), distances_dir)
        reader = edges.sparkSession.read.schema(frontier.schema).option(
            "recursiveFileLookup", True
        )
        while not frontier.isEmpty():
            known_distances = reader.parquet(distances_dir).withColumnRenamed(
                "hops", "best"
            )
            not_improved = F.col("best") <= F.col("hops")
            improved = lookup(
                _relax_distances(arcs, frontier),
                known_distances,
                "node",
                "left_anti",
                where=not_improved,
            )
            frontier = condense(improved, distances_dir)
        for removed_arcs in reversed(contractions):
            condense(
                _relax_distances(removed_arcs, reader.parquet(distances_dir)),
                distances_dir,
            )

        min_distances = (
            reader.parquet(distances_dir)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        return condense(lookup(components, min_distances, "node", "inner"))


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    arcs = _to_bidirectional_arcs(edges)
    one_hop_min = arcs.groupBy("peer").agg(
        F.min(
            F.least(_node_priority("node", seed), _node_priority("peer", seed))
        ).alias("first")
    )
    two_hop_candidates = lookup(arcs, one_hop_min, "peer", "inner")
    return two_hop_candidates.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _select_contractible_arcs(
    arcs: DataFrame, origins: DataFrame, seed: int
) -> DataFrame:
    """Return the arcs of an independent set of non-origin nodes: leaves and some of degree two."""
    low_degree = anti_join(
        arcs.groupBy("node").count().filter(F.col("count") <= 2), origins, "node"
    )
    low_degree = low_degree.select(
        "node",
        F.struct("count", _node_priority("node", seed).alias("draw")).alias("turn"),
    )
    candidate_arcs = lookup(arcs, low_degree, "node", "inner")
    peer_priorities = low_degree.toDF("peer", "peer_turn")
    peer_has_priority = F.col("peer_turn") < F.col("turn")
    deferred = lookup(
        candidate_arcs, peer_priorities, "peer", "left_semi", where=peer_has_priority
    )
    return semi_join(arcs, anti_join(low_degree, deferred, "node"), "node")


def _contract_nodes(arcs: DataFrame, removed_arcs: DataFrame) -> DataFrame:
    shortcuts = (
        removed_arcs.groupBy("node")
        .agg(
            F.min("peer").alias("a"),
            F.max("peer").alias("b"),
            F.sum("length").cast("int").alias("length"),
        )
        .filter(F.col("a") != F.col("b"))
        .drop("node")
    )
    remaining_arcs = anti_join(arcs, removed_arcs, "node")
    remaining_arcs = anti_join(
        remaining_arcs, removed_arcs.select(F.col("node").alias("peer")), "peer"
    )
    all_arcs = remaining_arcs.unionByName(_to_bidirectional_arcs(shortcuts))
    return all_arcs.groupBy("node", "peer").agg(F.min("length").alias("length"))


def _relax_distances(arcs: DataFrame, distances: DataFrame) -> DataFrame:
    """Return each node's shortest distance via any neighbour in ``distances``."""
    peer_distances = lookup(
        arcs, distances.withColumnRenamed("node", "peer"), "peer", "inner"
    )
    return peer_distances.groupBy("node").agg(
        F.min(F.col("hops") + F.col("length")).alias("hops")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs with ``node`` and ``peer`` columns."""
    directions = [
        F.struct(F.col(node).alias("node"), F.col(peer).alias("peer"))
        for node, peer in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def _node_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_map = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    relabelled = lookup(df, label_map, column).withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.drop("_label")
