"""Data skew handling: heavy-hitter detection and salting to spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.session import materialize

SKETCH_COUNTERS = 3 << 14

# Name of the column added by :func:`with_salt`.
SALT_COLUMN = "_turn"


def find_heavy_hitters(
    df: DataFrame, key: str, by: Sequence[str] = (), counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Find the frequent values of ``key`` in each ``by`` group, in one scan with bounded memory.

    Each task builds a frequent-items sketch (Misra and Gries, "Finding repeated elements", 1982) of
    size ``counters``, and only the sketches are shuffled. They are read individually rather than
    merged: a key's rows tend to be clustered, so its relative frequency is far higher in its own
    partition than in the table. A key is always reported if it reaches
    :func:`guaranteed_detection_share` of any partition, which is implied by reaching that share of
    the table. Less frequent keys may also be reported.

    Returns ``estimate``, each key's approximate row count with an error below that share of the
    table, and ``peak_share``, an upper bound on its share of the table. Null keys are excluded. The
    key must be a numeric, string or date column.
    """
    sketch = F.call_function(
        "approx_top_k", F.col(key), F.lit(counters), F.lit(counters)
    )
    sketches_df = (
        df.dropna(subset=key)
        .withColumn("_task", F.spark_partition_id())
        .groupBy("_task", *by)
        .agg(sketch.alias("_items"), F.count("*").alias("_rows"))
    )
    candidates_df = sketches_df.select(
        *by, "_rows", F.inline("_items").alias(key, "_count")
    )
    share = F.col("_count") / F.col("_rows")
    return candidates_df.groupBy(*by, key).agg(
        F.sum("_count").alias("estimate"), F.max(share).alias("peak_share")
    )


def guaranteed_detection_share(counters: int = SKETCH_COUNTERS) -> float:
    """Return the minimum share of rows at which :func:`find_heavy_hitters` always reports a key."""
    # Twice the sketch's error bound of 3.5 / slots, where counters = 0.75 * slots.
    return 2 * 3.5 * 0.75 / counters


def with_salt(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Add :data:`SALT_COLUMN`, a salt that differs between duplicate rows and is stable on retry.

    The salt is derived from the row's position in its Parquet file. Input that is not read directly
    from Parquet is materialized first, under ``folder`` if given.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation" and not plan.metadataOutput().isEmpty():
        with suppress(AnalysisException):
            return df.withColumn(SALT_COLUMN, _file_position_salt(df))
    materialized_df = materialize(df, folder)
    return materialized_df.withColumn(SALT_COLUMN, _file_position_salt(materialized_df))


def _file_position_salt(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return (
        F.hash(metadata["file_size"], metadata["file_modification_time"])
        + metadata["row_index"]
    )
