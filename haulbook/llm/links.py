"""Compute link counts and connected components from candidate groups without materializing pairs.

The similarity joins first deduplicate equal rows into *nodes*, then mark each node as a member of a
candidate group or as an outsider (a non-member that must be compared with the group). This module
splits a group's members into blocks and compares each block with every other block, and with every
partition of the outsiders, in tiles of bounded size. Per node, a tile emits only a link count and
one spanning forest edge.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.graph import connected_components
from haulbook.operators.joins import lookup

# Takes a block's members and returns a matcher that reports which members each probe row links to.
# The matcher is also told whether the probe rows are outsiders. Two nodes may each be an outsider
# to the other's group, in which case the matcher must report their link in one direction only.
BlockMatcherFactory = Callable[[Sequence], Callable[[Sequence, bool], np.ndarray]]

_HOST, _FELLOW, _OUTSIDER = range(3)
_TILE_KEYS = ("group", "block", "lane")


def assign_blocks(memberships: DataFrame, capacity: int) -> DataFrame:
    """Return each ``node`` that needs comparing, with one ``seats`` entry for each of its groups.

    ``memberships`` has the columns ``group``, ``node``, ``member`` and ``weight``. Each block of
    members and each partition of outsiders has a total weight of about ``capacity``.
    """
    member, weight = F.col("member"), F.col("weight")
    group_stats = memberships.groupBy("group").agg(
        F.ceil(F.sum(F.when(member, weight)) / capacity).alias("blocks"),
        F.floor(F.sum(F.when(member, 0).otherwise(weight)) / capacity).alias(
            "more_lanes"
        ),
        F.count("*").alias("nodes"),
    )
    comparable_groups = group_stats.filter((F.col("nodes") > 1) & (F.col("blocks") > 0))
    assignment = F.struct("group", "member", "blocks", "more_lanes")
    assigned = lookup(memberships, comparable_groups, "group", "inner")
    return assigned.groupBy("node").agg(F.collect_list(assignment).alias("seats"))


def compare_in_tiles(
    assigned: DataFrame,
    matcher_factory: BlockMatcherFactory,
    unpack: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> DataFrame:
    """Shuffle nodes to their tiles and compare them, returning ``node``, ``root`` and ``links``.

    ``assigned`` has ``node``, ``seats``, ``copies`` and the columns that ``matcher_factory`` reads,
    or those that ``unpack`` derives them from after the shuffle. ``links`` counts the source rows
    of the linked nodes, and ``root`` is a node in the same connected component.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in (part for batch in batches for part in unpack(batch)):
            columns = (column.to_numpy(zero_copy_only=False) for column in part.columns)
            yield from map(namedtuple("Seat", part.column_names), *columns)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_rows(batches), attrgetter(*_TILE_KEYS))
        results = (
            part
            for _, tile in tiles
            for part in _find_tile_links(tile, matcher_factory)
        )
        for parts in batched(results, 512):
            yield pa.record_batch(list(np.hstack(parts)), ["node", "root", "links"])

    num_partitions = int(assigned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        _replicate_to_tiles(assigned)
        .repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "role")
    )
    return ordered.mapInArrow(compare_partition, "node long, root long, links long")


def assign_components(
    nodes: DataFrame, tile_links: DataFrame, folder: str
) -> DataFrame:
    """Add ``n_links``, ``origin`` (the component's representative node) and ``component_id``.

    ``nodes`` has ``node``, ``copies`` and ``first_id``. ``tile_links`` is the materialized output
    of ``compare_in_tiles``.
    """
    origins = connected_components(
        tile_links.select("node", "root").toDF("a", "b"), folder
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    enriched = nodes.join(origins, "node", "left").join(link_counts, "node", "left")
    linked_nodes = nodes.select("node", "first_id").join(origins, "node")
    component_ids = linked_nodes.groupBy("origin").agg(
        F.min("first_id").alias("class_id")
    )
    new_columns = {
        "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
        "origin": F.coalesce("origin", "node"),
        "component_id": F.coalesce("class_id", "first_id"),
    }
    labelled = lookup(enriched, component_ids, "origin", spread_by="node")
    return labelled.withColumns(new_columns).drop("links", "class_id")


def _replicate_to_tiles(assigned: DataFrame) -> DataFrame:
    """Replicate each node to its tiles, pairing block ``i`` with every lane from ``i`` upwards.

    A lane is the probe side of a tile: lane ``j`` holds the members of block ``j``. Outsiders are
    spread over the last block's lane and any lanes after it.
    """
    member = F.col("member")
    blocks = F.col("blocks")
    extra_lanes = F.col("more_lanes")
    node_hash = F.xxhash64("node")
    other_index = F.col("other")
    own_index = F.when(member, F.pmod(node_hash, blocks)).otherwise(
        blocks - 1 + F.pmod(node_hash, extra_lanes + 1)
    )
    other_indices = F.sequence(
        F.lit(0), blocks - 1 + F.when(member, extra_lanes).otherwise(0)
    )
    role = (
        F.when(~member, _OUTSIDER)
        .when(other_index < own_index, _FELLOW)
        .otherwise(_HOST)
    )
    payload_columns = assigned.drop("seats").columns
    replicated = assigned.select(*payload_columns, F.inline("seats")).withColumn(
        "other", F.explode(other_indices)
    )
    tile_columns = (
        "group",
        F.least(own_index, other_index).alias("block"),
        F.greatest(own_index, other_index).alias("lane"),
    )
    return replicated.select(*tile_columns, role.alias("role"), *payload_columns)


def _find_tile_links(
    tile: Iterable, matcher_factory: BlockMatcherFactory
) -> Iterator[np.ndarray]:
    """Yield the links within one tile as stacked arrays of nodes, roots and link counts."""
    rows_by_role = {
        role: list(rows) for role, rows in groupby(tile, attrgetter("role"))
    }
    if not (block_rows := rows_by_role.get(_HOST)):
        return
    if block_rows[0].block != block_rows[0].lane or len(block_rows) == 1:
        del rows_by_role[_HOST]
    matcher = matcher_factory(block_rows)
    nodes, copies = _to_node_and_copy_arrays(block_rows)
    roots = np.arange(len(block_rows))
    link_counts = np.zeros(len(block_rows), np.int64)

    for role, probe_rows in rows_by_role.items():
        adjacency = matcher(probe_rows, role == _OUTSIDER)
        if role == _HOST:
            adjacency = np.triu(adjacency, 1)
        if (has_link := adjacency.any(axis=1)).any():
            adjacency = adjacency[has_link]
            probe_nodes, probe_copies = _to_node_and_copy_arrays(probe_rows)[
                :, has_link
            ]
            link_counts += probe_copies @ adjacency
            roots = _union_roots(roots, adjacency)
            yield np.stack(
                [
                    probe_nodes,
                    nodes[roots[adjacency.argmax(axis=1)]],
                    adjacency @ copies,
                ]
            )
    if link_counts.any():
        yield np.stack([nodes, nodes[roots], link_counts])[:, link_counts > 0]


def _to_node_and_copy_arrays(rows: Sequence) -> np.ndarray:
    return np.array([(row.node, row.copies) for row in rows], np.int64).T


def _union_roots(roots: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of all members that link to the same probe row."""
    while True:
        probe_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        candidate_roots = np.where(adjacency, probe_roots[:, None], len(roots)).min(
            axis=0
        )
        if not (candidate_roots < roots).any():
            return roots
        np.minimum.at(roots, roots.copy(), candidate_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
