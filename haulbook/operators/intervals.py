"""Interval merging and event sessionization.

Rows are pre-aggregated to one per key and day or time bucket. The size of each window partition
is therefore bounded by the time range, regardless of how many input rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulbook.functions.dates import to_epoch_seconds
from haulbook.operators.rows import union_by_name

_FIRST_DAY = "DATE '0001-01-01'"
_LAST_DAY = "DATE '9999-12-31'"


def keep_longest_periods(
    periods: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Keep the latest end date per key and start date, dropping empty periods.

    A null (open) end is replaced with the maximum date, 9999-12-31.
    """
    return (
        periods.withColumn(end, F.coalesce(end, F.expr(_LAST_DAY)))
        .filter(F.col(start) <= F.col(end))
        .groupBy(*by, start)
        .agg(F.max(end).alias(end))
    )


def merge_periods(
    periods: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent date ranges into disjoint periods."""
    islands = _group_contiguous_intervals(
        keep_longest_periods(periods, by, start, end), by, start, end, F.lit(1)
    )
    return islands.agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def fill_gaps(
    entities: DataFrame, periods: DataFrame, key: str, value: str, start: str, end: str
) -> DataFrame:
    """Return the periods plus a row with a null ``value`` for each gap in an entity's timeline."""
    sentinels = entities.select(key, F.date_add(F.expr(_LAST_DAY), 1).alias(start))
    with_sentinels = union_by_name(
        keep_longest_periods(periods, [key, value], start, end), sentinels
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(
        F.date_add(F.max(end).over(preceding_window), 1), F.expr(_FIRST_DAY)
    )
    gap = F.struct(
        F.lit(None).alias(value),
        F.col("_bare_from").alias(start),
        F.date_sub(start, 1).alias(end),
    )
    return (
        with_sentinels.withColumn("_bare_from", gap_start)
        .select(key, F.inline(F.array(F.struct(value, start, end), gap)))
        .filter(F.col(start) <= F.col(end))
    )


def build_session_fragments(
    events: DataFrame, by: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events to ``first_seen``, ``last_seen`` and ``row_count`` per key and time bucket.

    The bucket width equals ``gap``, so all events in a bucket belong to the same session.
    """
    time_bucket = F.floor(
        to_epoch_seconds(time_col).cast("double") / gap.total_seconds()
    )
    return (
        events.groupBy(*by, time_bucket.alias("_slot"))
        .agg(
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
            F.count("*").alias("row_count"),
        )
        .drop("_slot")
    )


def merge_sessions(
    fragments: DataFrame, by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge session fragments, or existing sessions, that are at most ``gap`` apart."""
    sessions = _group_contiguous_intervals(
        fragments, by, "first_seen", "last_seen", to_interval(gap)
    )
    return sessions.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("row_count").alias("row_count"),
    ).drop("_run")


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval column, truncated to whole seconds."""
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def _group_contiguous_intervals(
    df: DataFrame, by: Sequence[str], start: str, end: str, gap: Column
) -> GroupedData:
    window = Window.partitionBy(*by).orderBy(start, end)
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_opens", F.col(start) - gap > max_prev_end)
    return flagged.withColumn("_run", F.count_if("_opens").over(window)).groupBy(
        *by, "_run"
    )
