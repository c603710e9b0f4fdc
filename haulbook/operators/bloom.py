"""A size-bounded Bloom filter, built with Spark and probed by a native column expression."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from haulbook.operators.bitmap import single_bit, materialize_bitmap

FILTER_BYTES = 32 << 20
BITS_PER_KEY = 16

# Each bit index within a word uses six bits of the key's 64-bit hash; the rest select the word.
_MAX_HASHES = 5


class BloomFilter(NamedTuple):
    """A blocked Bloom filter for join-free membership tests with no false negatives.

    All bits for a key are in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
    space-efficient Bloom filters", 2007), so a probe is one array access in generated code.
    ``bits`` is a materialized single-row table that Spark passes to tasks as a constant.
    """

    bits: DataFrame
    words: int
    places: int
    key_type: DataType

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        count: int,
        max_bytes: int = FILTER_BYTES,
        folder: str | None = None,
    ) -> BloomFilter:
        """Build a filter from the single-column ``keys``, with at most ``count`` distinct values.

        The false positive rate is about 0.5% at 16 bits per key, which the default size allows for
        up to 16 million keys. Beyond that the size is capped and the rate rises: 3% at 8 bits per
        key and 40% at 2 bits. The filter is materialized under ``folder``, if given.
        """
        [field] = keys.schema
        num_words = max(min(math.ceil(count * BITS_PER_KEY / 64), max_bytes // 8), 1)
        num_hashes = min(
            max(round(0.6 * 64 * num_words / max(count, 1)), 1), _MAX_HASHES
        )
        word_index, mask = _position(F.col("key"), num_words, num_hashes)
        masks = (
            keys.toDF("key")
            .dropna()
            .select(word_index.alias("word"), mask.alias("bits"))
        )
        return cls(
            materialize_bitmap(masks, num_words, folder),
            num_words,
            num_hashes,
            field.dataType,
        )

    def may_hold(self, value: Column) -> Column:
        """Return true for all keys and occasional false positives; false otherwise or for null."""
        key = value.try_cast(self.key_type)
        word_index, mask = _position(key, self.words, self.places)
        unset_bits = F.bitwise_not(F.get(self.bits.scalar(), word_index))
        return key.isNotNull() & (unset_bits.bitwiseAND(mask) == 0)


def _position(key: Column, num_words: int, num_hashes: int) -> tuple[Column, Column]:
    """Return the key's word index and its bit mask within that word."""
    key_hash = F.xxhash64(key)
    bit_indexes = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(num_hashes)
    )
    bits = map(single_bit, bit_indexes)
    word_index = F.shiftrightunsigned(key_hash, 6 * _MAX_HASHES) % num_words
    return word_index.cast("int"), reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
