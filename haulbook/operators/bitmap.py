"""Bitmaps built with Spark and probed by column expressions, for exact ID membership tests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.session import materialize

_WORDS_PER_PAGE = 4096


class KeyBitmap(NamedTuple):
    """An exact set of integer keys that supports membership tests without a join.

    The bitmap has one bit per integer from ``low`` to ``high``, so the caller limits its size by
    limiting that range. See :func:`materialize_bitmap` for the format of ``bits``.
    """

    bits: DataFrame
    low: int
    high: int

    @classmethod
    def of(
        cls, keys: DataFrame, low: int, high: int, folder: str | None = None
    ) -> KeyBitmap:
        """Build a bitmap of the values from ``low`` to ``high`` in the single-column ``keys``."""
        word_index, bit_index = _position(F.col("key"), low, high)
        masks = keys.toDF("key").select(
            word_index.alias("word"), single_bit(bit_index).alias("bits")
        )
        return cls(
            materialize_bitmap(masks.dropna(), (high - low) // 64 + 1, folder),
            low,
            high,
        )

    def holds(self, value: Column) -> Column:
        """Return true if ``value`` is in the set, and false for any other integer or null."""
        word_index, bit_index = _position(value, self.low, self.high)
        return F.getbit(F.get(self.bits.scalar(), word_index), bit_index).eqNullSafe(1)


def materialize_bitmap(
    masks: DataFrame, num_words: int, folder: str | None = None
) -> DataFrame:
    """Build an array of ``num_words`` 64-bit words by ORing each mask's ``bits`` into its ``word``.

    The result is a materialized single-row table that Spark passes to tasks as a constant. Masks
    are pre-aggregated before the shuffle, so the size does not depend on how many there are.
    """
    zero_words = masks.sparkSession.range(num_words).select("id", F.lit(0))
    words = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    page = F.floor(F.col("word") / _WORDS_PER_PAGE).alias("page")
    pages = words.groupBy(page).agg(_collect_bits_ordered_by("word").alias("bits"))
    return materialize(
        pages.agg(F.flatten(_collect_bits_ordered_by("page")).alias("bits")), folder
    )


def single_bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at index ``place`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _position(key: Column, low: int, high: int) -> tuple[Column, Column]:
    """Return the key's word index and bit index. Both are null if the key is out of range."""
    offset = F.when(key.between(low, high), key.cast("long")) - low
    return F.shiftright(offset, 6).cast("int"), offset.bitwiseAND(63).cast("int")


def _collect_bits_ordered_by(order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, "bits")))["bits"]
