"""Order-dependent calculations over groups too large for one task.

A window function processes each group in a single task. These operators instead split the rows into
evenly sized range partitions, compute within each partition, and carry one summary row across
partitions. The partitions are materialized to a shared table first, so their sampled bounds cannot
change on task retry. Rows that tie on every sort column stay in one partition, so end the ordering
with a unique tiebreaker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulbook.functions.text import ColumnOrName
from haulbook.operators.joins import lookup
from haulbook.session import materialize
from haulbook.sources.storage import scratch_folder

Aggregate = Callable[[ColumnOrName], Column]

# ``monotonically_increasing_id`` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    with _range_partition(rows, order, by) as ranged_df:
        sorted_df = ranged_df.sortWithinPartitions(*by, *order)
        partitioned_df = materialize(sorted_df.withColumn("_position", position))
    offsets_df = materialize(
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .withColumn(
            "_before",
            F.coalesce(F.sum("_rows").over(_preceding_partitions_window(by)), F.lit(0)),
        )
        .select(
            *by, "_slice", (F.col("_before") - F.col("_first") + 1).alias("_offset")
        )
    )
    joined_df = _join_partition_summaries(partitioned_df, offsets_df, by)
    return joined_df.select(
        *rows.columns, (F.col("_position") + F.col("_offset")).alias(output_col)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``sums`` and ``maxima`` map each output column to its input column. The first row of a group
    gets 0 and null respectively.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates: dict[str, tuple[Aggregate, str]] = {
        **{name: (F.sum, column) for name, column in sums.items()},
        **{name: (F.max, column) for name, column in maxima.items()},
    }
    with _range_partition(rows, order, by) as ranged_df:
        partitioned_df = materialize(ranged_df)
    summary_window = _preceding_partitions_window(by)
    carryover_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(
            *[
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            ]
        )
        .select(
            *by,
            "_slice",
            F.count("*").over(summary_window).alias("_earlier"),
            *[
                agg_fn(name).over(summary_window).alias(f"_{name}")
                for name, (agg_fn, _) in aggregates.items()
            ],
        )
        .filter(F.col("_earlier") > 0)
    )
    local_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast has at most
    # one row per partition.
    return _join_partition_summaries(
        partitioned_df, F.broadcast(carryover_df), by
    ).select(
        *rows.columns,
        *[
            (
                F.zeroifnull(f"_{name}")
                + F.zeroifnull(F.sum(column).over(local_window))
            ).alias(name)
            for name, column in sums.items()
        ],
        *[
            F.greatest(f"_{name}", F.max(column).over(local_window)).alias(name)
            for name, column in maxima.items()
        ],
    )


def exact_quantiles(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return ``group_size`` and, for each quantile q, the value at rank ``ceil(q * group_size)``.

    The result has one row per group. Nulls are ignored, and groups with only nulls are omitted.
    """
    value_counts_df = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(F.struct(*by).alias("_group"), value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_df = with_preceding_aggregates(
        value_counts_df, [value_col], ["_group"], sums={"_below": "_copies"}
    )
    group_sizes_df = cumulative_df.groupBy("_group").agg(
        F.sum("_copies").alias("group_size")
    )

    def quantile_expr(quantile: Fraction) -> Column:
        within_rank = (
            F.col("_below") * quantile.denominator
            < F.col("group_size") * quantile.numerator
        )
        return F.max(F.when(within_rank, F.col(value_col)))

    return (
        lookup(cumulative_df, group_sizes_df, "_group", "inner")
        .groupBy("_group", "group_size")
        .agg(
            *[
                quantile_expr(quantile).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
        .select("_group.*", "group_size", *quantiles)
    )


@contextmanager
def _range_partition(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> Iterator[DataFrame]:
    """Range-partition the rows, materializing them first so sampling does not recompute them."""
    with scratch_folder(rows.sparkSession, "unsorted") as scratch_path:
        ranged_df = materialize(rows, scratch_path).repartitionByRange(*by, *order)
        yield ranged_df.withColumn("_slice", F.spark_partition_id())


def _preceding_partitions_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding summary rows, at most one per partition."""
    return (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_summaries(
    partitioned_df: DataFrame, summaries_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_of_{key}" for key in (*by, "_slice")}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return partitioned_df.join(
        summaries_df.withColumnsRenamed(key_aliases), conditions, "left"
    )
