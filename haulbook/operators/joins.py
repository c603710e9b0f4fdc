"""Skew-resistant joins that keep a hot key from overloading a single task.

A side is broadcast only when its measured size allows, and is shuffled otherwise. Adaptive query
execution (AQE) can then split a skewed partition of a shuffle join, but only if both sides come
directly from a shuffle, no downstream step relies on the join's partitioning, and the skewed side
is not the nullable side of an outer join. These joins are structured so that all three conditions
hold.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from haulbook.session import cap_size_settings

BROADCAST_THRESHOLD_BYTES = 32 << 20

# Spark estimates table size from compressed files, but the hash table can be 30 times larger.
_AUTO_BROADCAST_THRESHOLD_BYTES = 1 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join on same-named key columns, tolerating heavily skewed keys in ``rows``.

    A hash of the join key, seeded per join, is added to the join condition. This does not change
    the result, but it gives the join its own shuffles, which AQE can split, instead of reusing the
    partitioning of an adjacent aggregation or join on the same key.

    ``where`` is an additional join condition. ``spread_by`` names a column used to distribute
    null-key rows, which never match, evenly across partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_other_{key}" for key in keys}
    seed = F.lit(zlib.crc32(repr((how, rows.columns, table.columns)).encode()))
    key_hash = F.hash(seed, *[_cast_key_to_match(table, rows, key) for key in keys])
    if spread_by:
        has_null_key = reduce(operator.or_, [F.isnull(key) for key in keys])
        key_hash = F.when(has_null_key, F.hash(spread_by)).otherwise(key_hash)
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions.append(key_hash == F.hash(seed, *key_aliases.values()))
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``table``, which should have few duplicate keys."""
    return lookup(rows, table.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is absent from ``table``, which may have many duplicate keys."""
    return lookup(rows, table.select(*keys).distinct(), keys, "left_anti")


def broadcast_if_small(
    table: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is at most ``limit`` bytes.

    Use this when the other side of the join is so large that avoiding its shuffle justifies
    exceeding Spark's general threshold. No hint is added if the session has disabled broadcasts.
    """
    spark = table.sparkSession
    if not may_broadcast(spark, 0):
        return table
    [size] = table.agg(estimate_broadcast_bytes(table.schema)).first()
    return F.broadcast(table) if may_broadcast(spark, size, limit) else table


def limit_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that restricts automatic broadcasts to very small tables.

    Use this for jobs with many joins, where the driver holds all broadcasts in memory at once.
    """
    return cap_size_settings(
        spark, _AUTO_BROADCAST_THRESHOLD_BYTES, "spark.sql.autoBroadcastJoinThreshold"
    )


def estimate_broadcast_bytes(fields: Iterable[StructField]) -> Column:
    """Return an aggregate that estimates the total broadcast size of ``fields`` in bytes."""
    return F.zeroifnull(
        F.sum(sum(map(_estimate_field_bytes, fields), F.lit(24).cast("long")))
    )


def may_broadcast(
    spark: SparkSession, size: int, limit: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether a measured ``size`` is within ``limit`` and the session allows broadcasts."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return size <= limit and not broadcast_disabled


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's file size is within the auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_key_ranges(rows: DataFrame, *keys: str) -> dict[str, list]:
    """Return the min and max of each key, for building predicates that enable file skipping."""
    return (
        rows.agg(*[F.array(F.min(key), F.max(key)).alias(key) for key in keys])
        .first()
        .asDict()
    )


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, returning one row per child and one per childless parent.

    Parent keys must not be null. This runs as an inner join because AQE cannot split one parent's
    children across tasks when they are on the nullable side of an outer join.
    """
    childless_keys = (
        parents.select(key, F.lit(False).alias("_is_child"))
        .unionByName(children.select(key, F.lit(True).alias("_is_child")))
        .groupBy(key)
        .agg(F.max("_is_child").alias("_has_child"))
        .filter(~F.col("_has_child"))
        .select(key)
    )
    return lookup(
        children.unionByName(childless_keys, allowMissingColumns=True),
        parents,
        key,
        "inner",
    )


def join_effective_periods(
    rows: DataFrame,
    periods: DataFrame,
    on: str,
    *,
    day: str = "day",
    start: str = "dt_inicio",
    end: str = "dt_final",
    spread_by: str | None = None,
) -> DataFrame:
    """Left join each row to every period with the same key whose date range contains ``day``.

    Both bounds are inclusive, a null end is open-ended and a null start never matches. Unlike an
    as-of join, all overlapping periods match and a gap does not fall back to an earlier period.
    """
    is_effective = F.col(day).between(F.col(start), F.coalesce(end, day))
    return lookup(rows, periods, on, where=is_effective, spread_by=spread_by)


def _cast_key_to_match(table: DataFrame, rows: DataFrame, key: str) -> Column:
    """Cast the key of ``rows`` to its type in ``table`` so that equal values hash identically."""
    target_type = table.schema[key].dataType
    return (
        F.col(key)
        if rows.schema[key].dataType == target_type
        else F.col(key).try_cast(target_type)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    # A nested value takes at most 4x its JSON size, as a number needs at least a digit and a comma.
    return (
        F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)).cast("long") * 4
        + 16
    )
