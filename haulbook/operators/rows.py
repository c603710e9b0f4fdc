"""Small DataFrame transformations shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.text import ColumnOrName
from haulbook.session import estimate_task_count

_MIN_CHUNK_SIZE = 1024


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def transform_existing_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of ``columns`` that exists in ``df`` with the result of applying ``func``."""
    return df.withColumns(
        {name: func(F.col(name)) for name in columns if name in df.columns}
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column for use in filters or joins, blocking predicate pushdown through it.

    Spark inlines a column's expression into every predicate that it pushes down, so a regular
    expression would be evaluated several times per row. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, preserving nulls in other columns.

    Unlike a ranking window, partial aggregation reduces a hot key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), order_by).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (which must be at least 1) and drop that column.

    Only rows with a high count are shuffled. They are split into chunks distributed across tasks.
    """
    is_small = F.col(count_col) <= _MIN_CHUNK_SIZE
    chunk_size = F.greatest(F.ceil(F.sqrt(count_col)), F.lit(_MIN_CHUNK_SIZE))
    chunk_starts = F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, chunk_size))
    chunks_df = df.filter(~is_small).withColumn("_from", chunk_starts)
    shuffled_df = chunks_df.repartition(estimate_task_count(df), *chunks_df.columns)
    shuffled_df = shuffled_df.withColumn(
        count_col, F.least(chunk_size, F.col(count_col) - F.col("_from"))
    ).drop("_from")
    repeat_expr = F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    return (
        df.filter(is_small)
        .union(shuffled_df)
        .withColumn(count_col, repeat_expr)
        .drop(count_col)
    )


def count_where(**conditions: Column) -> list[Column]:
    """Return one conditional count aggregate per condition, aliased to its keyword."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up over ``keys``, adding ``level``, the number of keys aggregated out.

    Unlike Spark's rollup, this returns a grand total even for empty input. The aggregates must
    ignore an all-null row.
    """
    sentinel_df = df.sparkSession.range(1).select(F.lit(False).alias("_real"))
    padded_df = union_by_name(df.withColumn("_real", F.lit(True)), sentinel_df)
    level = F.bit_count(F.grouping_id()).alias("level")
    rollup_df = padded_df.rollup(*keys).agg(
        level, F.max("_real").alias("_real"), *aggregates
    )
    result_df = rollup_df.filter(F.col("_real") | (F.col("level") == len(keys)))
    return result_df.select("level", *rollup_df.drop("level", "_real").columns)
