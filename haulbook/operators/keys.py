"""Pre-shuffle filtering of large tables by the join keys of a selection.

Filtering has three steps, in order of increasing cost:

1. The min/max key range is pushed down to the scan. Ids increase over time, so most files are
   skipped.
2. A small key set is broadcast, and dense ids are encoded as a size-bounded bitmap. Both are exact,
   so no further step is needed. Otherwise a size-bounded Bloom filter drops nearly all
   non-matching rows in the scan stage.
3. Rows that pass the Bloom filter are semi-joined with the keys, so the result is always exact.

The Spark driver copies a bitmap or Bloom filter into every downstream stage, twice for each scan
that uses it. A large one is therefore applied in a separate job, and the plan continues from the
materialized result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from haulbook.operators.bitmap import KeyBitmap
from haulbook.operators.bloom import FILTER_BYTES, BloomFilter
from haulbook.operators.joins import (
    estimate_broadcast_bytes,
    semi_join,
    may_broadcast,
    anti_join,
)
from haulbook.session import materialize

# Session config key for the maximum size of each bitmap and Bloom filter, in bytes.
FILTER_BYTES_SETTING = "haulbook.filter.bytes"

# A job holds several key sets at once. This caps their broadcasts and, by default, their Bloom
# filters, which use 16 bits per key compared with one bit for a bitmap of dense ids.
_MAX_KEY_SET_BYTES = 4 << 20

# Largest bitmap or Bloom filter that may stay inline in the query plan.
_MAX_INLINE_FILTER_BYTES = 1 << 19

# Above this many keys per byte, a Bloom filter's false positive rate would exceed 85%.
_MAX_KEYS_PER_BYTE = 16

# Above this many bits per key, a bitmap would be larger than the keys themselves.
_MAX_BITS_PER_KEY = 64


@dataclass
class KeySet:
    """The non-null values of a materialized column. Create with :func:`build_key_sets`."""

    keys: DataFrame
    count: int
    span: tuple
    is_small: bool
    folder: str | None = None

    @cached_property
    def bloom(self) -> BloomFilter:
        """The Bloom filter, built lazily and reused for every table."""
        return BloomFilter.of(
            self.keys, self.count, self._room(_MAX_KEY_SET_BYTES), self.folder
        )

    @cached_property
    def bitmap(self) -> KeyBitmap:
        """The exact bitmap, built lazily and reused. Check :meth:`fits_bitmap` first."""
        return KeyBitmap.of(self.keys, *self.span, self.folder)

    def _room(self, default: int) -> int:
        return int(self.keys.sparkSession.conf.get(FILTER_BYTES_SETTING, str(default)))

    @property
    def _fits_bloom(self) -> bool:
        return self.count <= _MAX_KEYS_PER_BYTE * self._room(_MAX_KEY_SET_BYTES)

    def in_range(self, column: str) -> Column:
        """Return a predicate that ``column`` is between the minimum and maximum key."""
        return F.col(column).between(*self.span)

    def fits_bitmap(self, df: DataFrame, column: str) -> bool:
        """Check that the keys and ``column`` are integers and the key range is small and dense."""
        fields = *self.keys.schema, df.schema[column]
        if not self.count or not all(
            isinstance(field.dataType, IntegralType) for field in fields
        ):
            return False
        min_key, max_key = self.span
        return max_key - min_key < min(
            _MAX_BITS_PER_KEY * self.count, 8 * self._room(FILTER_BYTES)
        )

    def needs_shuffle(self, df: DataFrame, column: str) -> bool:
        """Return whether :meth:`select` requires a shuffle."""
        return (
            bool(self.count) and not self.is_small and not self.fits_bitmap(df, column)
        )

    def passes(self, df: DataFrame, column: str) -> Column:
        """Return a membership predicate on ``column`` that may have false positives only.

        If the keys would saturate the Bloom filter, it is not built and only the range is checked.
        """
        if self.fits_bitmap(df, column):
            return self.in_range(column) & self.bitmap.holds(F.col(column))
        if not self._fits_bloom:
            return self.in_range(column)
        return self.in_range(column) & self.bloom.may_hold(F.col(column))

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Prefilter ``df`` with :meth:`passes`, without a join."""
        return self._shed_filter(df.filter(self.passes(df, column)), column)

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows whose ``column`` is in the key set."""
        if not self.count:
            return df.filter(F.lit(False))
        if self.is_small:
            keys_df = F.broadcast(self.keys.toDF("_key"))
            condition = F.col(column) == F.col("_key")
            return df.filter(self.in_range(column)).join(
                keys_df, condition, "left_semi"
            )
        if self.fits_bitmap(df, column):
            return self.screen(df, column)
        return semi_join(
            self.screen(df, column), self.keys.toDF(column).distinct(), column
        )

    def exclude(self, df: DataFrame, column: str) -> DataFrame:
        """Return the exact complement of :meth:`select`, including rows with a null key.

        Rows rejected by the prefilter cannot match, so only the remaining rows are shuffled.
        """
        if not self.count:
            return df
        if self.is_small:
            keys_df = F.broadcast(self.keys.toDF("_key"))
            condition = F.col(column) == F.col("_key")
            return df.join(keys_df, condition, "left_anti")
        unmatched_df = self._shed_filter(
            df.filter(~self.passes(df, column).eqNullSafe(True)), column
        )
        if self.fits_bitmap(df, column):
            return unmatched_df
        return unmatched_df.union(
            anti_join(self.screen(df, column), self.keys.toDF(column), column)
        )

    def _shed_filter(self, filtered_df: DataFrame, column: str) -> DataFrame:
        """Materialize the rows if the bitmap or Bloom filter is too large to keep in the plan."""
        if self.fits_bitmap(filtered_df, column):
            size_bytes = (self.span[1] - self.span[0]) // 8
        else:
            size_bytes = 8 * self.bloom.words if self._fits_bloom else 0
        return (
            materialize(filtered_df, self.folder)
            if size_bytes > _MAX_INLINE_FILTER_BYTES
            else filtered_df
        )


def build_key_sets(
    materialized_df: DataFrame, *columns: str, folder: str | None = None
) -> list[KeySet]:
    """Build a key set per column in one pass. Filters are written under ``folder``, if given."""
    stat_exprs = [
        F.struct(
            F.count(name),
            F.min(name),
            F.max(name),
            estimate_broadcast_bytes([materialized_df.schema[name]]),
        )
        for name in columns
    ]
    spark = materialized_df.sparkSession
    stats = materialized_df.agg(*stat_exprs).first()
    is_small = partial(may_broadcast, spark, limit=_MAX_KEY_SET_BYTES)
    return [
        KeySet(
            materialized_df.select(name).dropna(),
            count,
            (min_key, max_key),
            is_small(size_bytes),
            folder,
        )
        for name, (count, min_key, max_key, size_bytes) in zip(columns, stats)
    ]


def filter_by_keys(
    df: DataFrame, column: str, keys_df: DataFrame, key: str, folder: str | None = None
) -> DataFrame:
    """Return the rows whose ``column`` matches column ``key`` of the materialized ``keys_df``."""
    [key_set] = build_key_sets(keys_df, key, folder=folder)
    return key_set.select(df, column)
