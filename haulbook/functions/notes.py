"""Extract fields from free-text shipment notes, such as ``DIARIA VG - 2000123 *05/03 NF 8812``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.conventions import TRIP_KEYWORD
from haulbook.functions.dates import format_day_month
from haulbook.functions.text import (
    ColumnOrName,
    as_column,
    regexp_extract_or_null,
    extract_word_before,
)

# A trip number follows the keyword and a hyphen or en dash; a service day follows an asterisk.
TRIP_PATTERN = rf"(?U){TRIP_KEYWORD}\s*[-–]\s*([0-9]+)"
MARKER_PATTERN = r"\*([0-9]{2}/[0-9]{2})"


def trip_number(note: ColumnOrName) -> Column:
    """Extract the first trip number; null if there is none or it overflows ``bigint``."""
    return regexp_extract_or_null(note, TRIP_PATTERN).try_cast("bigint")


def trip_numbers(note: ColumnOrName) -> Column:
    """Extract all trip numbers in order, skipping those that overflow ``bigint``."""
    matches = F.regexp_extract_all(note, F.lit(TRIP_PATTERN), 1)
    return F.array_compact(matches.try_cast("array<bigint>"))


def has_trip_number(note: ColumnOrName) -> Column:
    """Check whether the note contains a trip number of any length; never null."""
    return F.coalesce(as_column(note).rlike(TRIP_PATTERN), F.lit(False))


def marker(note: ColumnOrName) -> Column:
    """Extract the first ``DD/MM`` marker without validating the date; null if there is none."""
    return regexp_extract_or_null(note, MARKER_PATTERN)


def has_date_marker(note: ColumnOrName) -> Column:
    """Check whether the note contains a ``DD/MM`` marker; never null."""
    return F.coalesce(as_column(note).rlike(MARKER_PATTERN), F.lit(False))


def service_day(note: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the ``DD/MM`` service day from the note's marker, defaulting to the shipment date."""
    return F.coalesce(marker(note), format_day_month(day))


def service_word(note: ColumnOrName) -> Column:
    """Extract the service name, the upper-cased word before the trip keyword; null if absent.

    Here the keyword is case-insensitive and must be a standalone word. So ``DESCARGA VG-1`` has a
    trip number but no service word, while ``pernoite vg - 1`` has only a service word.
    """
    return extract_word_before(F.upper(note), TRIP_KEYWORD)
