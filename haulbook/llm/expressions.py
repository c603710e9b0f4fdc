"""Column expression helpers composed from Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_valid_text(column: str | Column) -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings, and invalid bytes become U+FFFD."""
    value = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(value.cast("string"), F.lit("")))


def fingerprint(key: str, text: str) -> Column:
    """Return a 128-bit hash of key and text that distinguishes rows despite null or duplicate keys."""
    key_str = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", F.length(key_str), key_str, F.col(text))))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, with a fast path for all-ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of a numeric array under an associative ``combine``.

    Each round doubles the stride between combined elements (Hillis-Steele scan). This takes
    O(n log n), whereas appending to an array one element at a time would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(initial: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(steps, initial, scan_step)

    return let(values.cast("array<long>"), scan)
