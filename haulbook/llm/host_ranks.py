"""Personalised PageRank on the host link graph: forward for trust, reversed for distrust.

A rank is a sum of per-iteration deltas (the ``wave_*`` columns): the seed values, followed by the
mass propagated at each hop. The edges are bucketed once, so each iteration shuffles only ranks. One
materialized table holds the running total and the last few deltas, and it is deleted as soon as the
next one is written.

In a cyclic graph the deltas decay only by the damping factor, but they soon become nearly
collinear. Every few iterations they are therefore used to extrapolate the rest of the sum (Sidi,
"Vector extrapolation methods with applications to solution of large systems of equations and to
PageRank computations", 2008). The residual is still tracked exactly, so the error bound holds.
"""

from __future__ import annotations

import itertools
import logging
from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import lookup
from haulbook.operators.rows import union_by_name
from haulbook.session import condense, estimate_task_count
from haulbook.sources.buckets import ROWS_PER_LANE, KeySalting, write_bucketed
from haulbook.sources.storage import scratch_folder

log = logging.getLogger(__name__)

_NODE = ["host", "trusted"]

# The delta columns used for one extrapolation step.
_WAVES = tuple(f"wave_{i}" for i in range(6))


def propagate_ranks(
    links: DataFrame,
    seeds: DataFrame,
    damping: float,
    tolerance: float,
    folder: str | None = None,
) -> DataFrame:
    """Compute and materialize ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds``.

    For each of the two ranks, the L1 error over all hosts is less than ``tolerance``.
    """
    spark = links.sparkSession
    with scratch_folder(spark, "ranks") as scratch, ExitStack() as checkpoint_stack:
        edges = condense(_build_weighted_edges(links), scratch)
        num_buckets = estimate_task_count(edges)
        salting = KeySalting(edges, _NODE, num_buckets, ROWS_PER_LANE, scratch)
        edges = write_bucketed(
            salting.dealt, f"{scratch}/arcs", [*_NODE, "lane"], num_buckets
        )

        def checkpoint(state: DataFrame) -> DataFrame:
            with checkpoint_stack.pop_all():
                return condense(
                    state, checkpoint_stack.enter_context(scratch_folder(spark, "wave"))
                )

        def with_next_delta(state: DataFrame) -> DataFrame:
            *_, last_col = delta_cols = _get_delta_columns(state)
            senders = salting.copied(
                state.filter(F.col(last_col) != 0).select(*_NODE, last_col), _NODE
            )
            contribution = (F.col(last_col) * F.col("share") * damping).alias(
                _WAVES[len(delta_cols)]
            )
            messages = edges.join(senders, [*_NODE, "lane"]).select(
                "to", "trusted", contribution
            )
            combined = union_by_name(state, messages.withColumnRenamed("to", "host"))
            sums = [
                F.zeroifnull(F.sum(name)).alias(name)
                for name in combined.drop(*_NODE).columns
            ]
            return combined.groupBy(*_NODE).agg(*sums)

        state = checkpoint(
            seeds.select(*_NODE, F.lit(0.0).alias("total"), F.lit(1.0).alias(_WAVES[0]))
        )
        for iteration in itertools.count():
            # Each delta's L1 norm is at most ``damping`` times that of the previous delta.
            norms = _sum_by_rank_type(
                state, [F.abs(_get_delta_columns(state)[-1])]
            ).values()
            if (
                max((norm for [norm] in norms), default=0) * damping / (1 - damping)
                < tolerance
            ):
                break
            if _WAVES[-1] in state.columns:
                state = _extrapolate_ranks(state)
            state = checkpoint(with_next_delta(state))
        log.info("the ranks settled after %d waves", iteration)

        rank = sum(map(F.col, _get_delta_columns(state)), F.col("total"))
        trusted = F.col("trusted")
        sums = (
            F.round(F.sum(F.greatest(F.when(condition, rank), F.lit(0.0))), 12).alias(
                name
            )
            for name, condition in {"trust": trusted, "distrust": ~trusted}.items()
        )
        return condense(state.groupBy("host").agg(*sums), folder)


def _extrapolate_ranks(state: DataFrame) -> DataFrame:
    """Merge the deltas into the total, minimizing the residual left to propagate.

    Truncating the sum before a delta leaves that delta as the residual. A weighted mean of these
    partial sums has the same weighted mean of the deltas as its residual, which least squares
    minimizes. If the result is no smaller than the last delta, that delta is used instead, so
    extrapolation never slows convergence.
    """
    num_deltas = len(_WAVES)
    products = [
        F.col(left) * F.col(right)
        for left, right in itertools.product(_WAVES, repeat=2)
    ]
    weights = {}
    for rank_type, sums in _sum_by_rank_type(state, products).items():
        gram = np.reshape(sums, (num_deltas, num_deltas)) / (max(sums) or 1)
        solution = np.linalg.solve(
            gram + 1e-13 * np.eye(num_deltas), np.ones(num_deltas)
        )
        weights[rank_type] = solution / solution.sum()
    for rank_type, (extrapolated_norm, last_norm) in _sum_by_rank_type(
        state, [F.abs(_weighted_mean(weights)), F.abs(_WAVES[-1])]
    ).items():
        if not extrapolated_norm < last_norm:
            weights[rank_type] = np.eye(num_deltas)[-1]
    total = F.col("total") + _weighted_mean(
        {rank_type: 1 - coeffs.cumsum() for rank_type, coeffs in weights.items()}
    )
    return state.select(
        *_NODE, total.alias("total"), _weighted_mean(weights).alias(_WAVES[0])
    )


def _weighted_mean(weights: dict[bool, np.ndarray]) -> Column:
    def combine_deltas(coeffs: np.ndarray) -> Column:
        return sum(
            weight * F.col(delta_col)
            for weight, delta_col in zip(coeffs.tolist(), _WAVES)
        )

    return F.coalesce(
        *[
            F.when(F.col("trusted") == rank_type, combine_deltas(weights[rank_type]))
            for rank_type in weights
        ]
    )


def _sum_by_rank_type(
    state: DataFrame, values: list[Column]
) -> dict[bool, list[float]]:
    """Sum each of ``values`` over all hosts, separately for trust and distrust."""
    return dict(state.groupBy("trusted").agg(F.array(*map(F.sum, values))).collect())


def _get_delta_columns(state: DataFrame) -> list[str]:
    return [name for name in state.columns if name in _WAVES]


def _build_weighted_edges(links: DataFrame) -> DataFrame:
    """Return the ``share`` of each host's trust or distrust that propagates ``to`` each neighbor."""
    is_cross_host = (F.col("source") != F.col("target")) & (
        F.least("source", "target") != ""
    )
    link_counts = (
        links.filter(is_cross_host)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    directions = [
        F.struct(
            F.col(src).alias("host"),
            F.col(dst).alias("to"),
            F.lit(rank_type).alias("trusted"),
        )
        for src, dst, rank_type in (
            ("source", "target", True),
            ("target", "source", False),
        )
    ]
    edges = link_counts.select(F.inline(F.array(*directions)), "weight")
    totals = edges.groupBy(*_NODE).agg(F.sum("weight").alias("total"))
    share = (F.col("weight") / F.col("total")).alias("share")
    return lookup(edges, totals, _NODE, "inner").select(*_NODE, "to", share)
