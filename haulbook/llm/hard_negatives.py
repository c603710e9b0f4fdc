"""Hard negative mining for contrastive training: rows of other labels that score near a positive.

The search is exact. Anchors and rows are hash-partitioned into blocks of bounded size, and each
pair of an anchor block and a row block forms a tile, which is scored with packed integer inner
products. A tile emits only its top-k rows per anchor. Block assignment is independent of labels and
values, so a frequent label or vector causes no skew.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.llm.expressions import let
from haulbook.llm.packed_products import SQUARED_LENGTH_LIMIT, iter_inner_products
from haulbook.operators.rows import union_by_name, with_pushdown_barrier
from haulbook.session import materialize

# An anchor's index in its tile, and the indices and scores of its candidate rows.
_CandidateScores = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for hard negative mining.

    A vector component x is quantized to floor(``scale`` * x). Each anchor gets up to ``positives``
    rows with the same label, and each positive gets up to ``negatives`` rows with other labels that
    score between ``low_percent`` and ``high_percent`` of its score. A block holds about
    ``block_values`` components, which bounds task memory without affecting the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_values: int = 1 << 21


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    A score is the integer inner product with the anchor. Candidates are ranked by score descending,
    then by key ascending with nulls last. ``rank`` numbers each positive's negatives from 1. A
    positive with no negatives, such as one with a score below zero, produces no rows.

    Rows with a null label, a null vector, or a null or non-finite component are excluded, as are
    rows whose squared norm would overflow 64 bits. Shorter vectors are zero-padded, so an empty
    vector scores 0. Duplicate rows are treated separately and can be each other's positives. Other
    columns are ignored, and empty input returns no rows.
    """
    points = materialize(_points(df, is_anchor, key, vector, label, config.scale))
    grid = _TileGrid(points, config.block_values)
    anchors = points.filter("is_anchor")

    full_range = F.array(_score_range(F.lit(-(2**63)), F.lit(2**63 - 1)))
    matches = grid.best(
        anchors.withColumn("bands", full_range), config.positives, same_label=True
    )
    positives = materialize(
        matches.selectExpr(
            "anchor", "rank - 1 AS band", "id AS positive_id", "score AS positive_score"
        )
    )

    def score_bound(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(19,0)") * percent / 100

    band = _score_range(
        F.ceil(score_bound(config.low_percent)),
        F.floor(score_bound(config.high_percent)),
    )
    sorted_bands = F.sort_array(F.collect_list(F.struct("band", band.alias("scores"))))[
        "scores"
    ]
    bands = positives.groupBy(F.col("anchor").alias("row")).agg(
        sorted_bands.alias("bands")
    )
    negatives = grid.best(
        anchors.join(bands, "row"), config.negatives, same_label=False
    )
    return (
        negatives.join(positives, ["anchor", "band"])
        .join(anchors.selectExpr("row AS anchor", "id AS anchor_id"), "anchor")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


class _TileGrid:
    """A blocked cross join of anchors with the materialized ``points``."""

    def __init__(self, points: DataFrame, block_values: int):
        aggregates = F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        num_points, num_anchors, max_dim = points.agg(*aggregates).first()
        rows_per_block = max(block_values // max(max_dim or 0, 16), 1)
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        anchor_blocks = max(math.ceil(num_anchors / rows_per_block), 1)
        point_blocks = max(
            math.ceil(num_points / rows_per_block),
            math.ceil(2 * parallelism / anchor_blocks),
        )
        self._points = points
        self._blocks = {"down": anchor_blocks, "across": point_blocks}

    def best(self, anchors: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per ``anchor`` and score ``band``, with their ``rank``."""

        def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
            bucketed = df.withColumn(
                hash_axis, F.pmod(F.hash("row"), F.lit(self._blocks[hash_axis]))
            )
            block_ids = F.sequence(F.lit(0), F.lit(self._blocks[replica_axis] - 1))
            return bucketed.withColumn(replica_axis, F.explode(block_ids))

        def search_tile(tile: pa.Table) -> pa.Table:
            anchor_mask = pc.is_valid(tile["bands"])
            return _top_k_in_tile(
                tile.filter(anchor_mask),
                tile.filter(pc.invert(anchor_mask)),
                k,
                same_label,
            )

        max_partitions = int(
            anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        schema = StructType.fromDDL("anchor long, band long, score long, row long")
        candidates = (
            union_by_name(
                assign_tiles(anchors, "down", "across"),
                assign_tiles(self._points, "across", "down"),
            )
            .repartition(
                min(math.prod(self._blocks.values()), max_partitions), *self._blocks
            )
            .groupBy(*self._blocks)
            .applyInArrow(
                search_tile, schema.add("id", self._points.schema["id"].dataType)
            )
        )
        # Spark applies the limit in each task before the shuffle, so this window stays small.
        rank_window = Window.partitionBy("anchor", "band").orderBy(
            F.desc("score"), F.asc_nulls_last("id"), "row"
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k)


def _points(
    df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: int
) -> DataFrame:
    """Return the valid rows, each with a unique ``row`` ID and an integer-quantized ``vector``."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**32, F.floor(scaled))

    def null_if_invalid(values: Column) -> Column:
        def subtract_square(acc: Column, x: Column) -> Column:
            return F.try_subtract(acc, F.try_multiply(x, x))

        # A null component or an overflow yields null here, which also fails the check.
        headroom = F.aggregate(values, F.lit(SQUARED_LENGTH_LIMIT - 1), subtract_square)
        return F.when(headroom >= 0, values)

    selected = df.select(
        F.col(key).alias("id"),
        F.col(label).alias("label"),
        F.col(vector).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    quantized = with_pushdown_barrier(
        selected, "vector", let(F.transform("vector", quantize), null_if_invalid)
    )
    valid_df = quantized.dropna(subset=["label", "vector"])
    return valid_df.withColumn("row", F.monotonically_increasing_id())


def _score_range(low: Column, high: Column) -> Column:
    bounds = (
        F.greatest(F.least(bound, F.lit(2**63 - 1)), F.lit(-(2**63)))
        for bound in (low, high)
    )
    return F.array(*bounds).cast("array<long>")


def _top_k_in_tile(
    anchors: pa.Table, points: pa.Table, k: int, same_label: bool
) -> pa.Table:
    points = points.sort_by([("id", "ascending"), ("row", "ascending")])
    point_row_ids = points["row"].to_numpy()
    anchor_row_ids = anchors["row"].to_numpy()
    bands = anchors["bands"].to_pylist()
    results = array("q")
    score_candidates = _score_same_label if same_label else _score_other_labels
    for anchor, indices, scores in score_candidates(anchors, points):
        for band, top_k in enumerate(_top_k_per_band(scores, bands[anchor], k)):
            for score, point_idx in zip(
                scores[top_k].tolist(), indices[top_k].tolist()
            ):
                results.extend((anchor, band, score, point_idx))
    anchor, band, score, point_idx = np.array(results, np.int64).reshape(-1, 4).T
    columns = {
        "anchor": anchor_row_ids[anchor],
        "band": band,
        "score": score,
        "row": point_row_ids[point_idx],
    }
    return pa.table(columns | {"id": points["id"].take(point_idx)})


def _score_same_label(
    anchors: pa.Table, points: pa.Table
) -> Iterator[_CandidateScores]:
    """Score same-label candidates, packing each label separately to skip cross-label products."""
    (anchor_vectors, point_vectors), point_row_ids = (
        _to_padded_matrices(anchors, points),
        points["row"].to_numpy(),
    )
    anchors_by_label, points_by_label = map(
        _group_indices_by_label, _encode_labels(anchors, points)
    )
    anchor_row_ids = anchors["row"].to_numpy()
    for label in anchors_by_label.keys() & points_by_label.keys():
        anchor_indices = anchors_by_label[label]
        point_indices = points_by_label[label]
        for anchor, scores in zip(
            anchor_indices.tolist(),
            iter_inner_products(
                anchor_vectors[anchor_indices], point_vectors[point_indices]
            ),
        ):
            not_self = point_row_ids[point_indices] != anchor_row_ids[anchor]
            yield anchor, point_indices[not_self], scores[not_self]


def _score_other_labels(
    anchors: pa.Table, points: pa.Table
) -> Iterator[_CandidateScores]:
    """Score candidates with other labels, packing all rows once regardless of the label count."""
    anchor_labels, point_labels = _encode_labels(anchors, points)
    for anchor, scores in enumerate(
        iter_inner_products(*_to_padded_matrices(anchors, points))
    ):
        indices = np.flatnonzero(point_labels != anchor_labels[anchor])
        yield anchor, indices, scores[indices]


def _top_k_per_band(
    scores: np.ndarray, bands: list[list[int]], k: int
) -> Iterator[np.ndarray]:
    """Yield the indices of the top ``k`` scores in each band, breaking ties by lowest index.

    The scores are sorted once and reused to find the top-k cutoff of every band.
    """
    sorted_scores = np.sort(scores)
    for low, high in bands:
        end = sorted_scores.searchsorted(high, "right")
        cutoff = max(low, sorted_scores[end - k]) if end >= k > 0 else low
        indices = np.flatnonzero((scores >= cutoff) & (scores <= high))
        yield indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _encode_labels(anchors: pa.Table, points: pa.Table) -> list[np.ndarray]:
    """Encode both tables' labels as integers, using -1 for labels absent from ``points``."""
    point_labels = pc.unique(points["label"])
    tables = (anchors, points)
    return [
        pc.index_in(table["label"], point_labels).fill_null(-1).to_numpy()
        for table in tables
    ]


def _group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts[1:])))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to the rows of a matrix, zero-padded to a common width."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(int(lengths.max(initial=0)) for lengths in lengths_by_table)
    matrices = [
        np.zeros((len(lengths), width), np.int64) for lengths in lengths_by_table
    ]
    for matrix, table, lengths in zip(matrices, tables, lengths_by_table):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices
