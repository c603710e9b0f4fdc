"""Expressions that normalize licence plates and trip numbers for comparison and joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.text import (
    ColumnOrName,
    as_column,
    regexp_extract_or_null,
    normalize,
    strip,
)

# Normalized plate values treated as missing. A spreadsheet round trip turns blanks into NAN.
MISSING_PLATES = ("", "NAN")
PLATE_LENGTH = 7

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def clean_plate(plate: ColumnOrName) -> Column:
    """Strip, upper-case and remove spaces and hyphens. Dots are kept and null becomes ``''``."""
    return _remove_chars(normalize(plate), " -")


def is_plate_present(plate: ColumnOrName) -> Column:
    """Check that a normalized plate is not a missing-value placeholder."""
    return ~as_column(plate).isin(*MISSING_PLATES)


def is_one_edit_apart(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two strings have a Levenshtein distance of exactly 1."""
    return (F.abs(F.length(left) - F.length(right)) <= 1) & (
        F.levenshtein(left, right) == 1
    )


def in_old_pattern(plate: ColumnOrName) -> Column:
    """Convert a normalized plate to the old format, mapping A-J in position five to 0-9."""
    digit = F.translate(F.substring(plate, 5, 1), "ABCDEFGHIJ", "0123456789")
    converted = F.overlay(plate, digit, 5)
    return F.when(F.length(plate) == PLATE_LENGTH, converted).otherwise(
        as_column(plate)
    )


def clean_number(number: ColumnOrName) -> Column:
    """Strip and remove spaces, dots and hyphens. Leading zeros are kept and null becomes ``''``."""
    return _remove_chars(strip(F.coalesce(number, F.lit(""))), " .-")


def number_or_null(text: ColumnOrName) -> Column:
    """Parse a plain decimal number to six places; null for values like ``12-3`` or ``n/d``."""
    stripped = strip(text)
    return F.when(stripped.rlike(_DECIMAL_PATTERN), stripped.try_cast("decimal(38,6)"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse ``12`` or ``12.0`` as a ``bigint``; null for fractional or malformed values."""
    return regexp_extract_or_null(
        strip(text), r"\A([+-]?[0-9]++)(?:\.0*+)?\z"
    ).try_cast("bigint")


def trip_key(exported_id: ColumnOrName) -> Column:
    """Build the join key for a trip number; null unless it is a plain decimal number.

    Exported ids may be zero-padded, signed or formatted as floats, so the key is the number's
    shortest form without sign or decimal point: ``-012.0`` gives ``12`` and ``1.234`` gives
    ``1234``. Only string operations are used, so numbers of any length keep all their digits.
    """
    text = strip(exported_id)
    integer_part = F.coalesce(
        regexp_extract_or_null(text, r"\A[+-]?0*+([0-9]*+)"), F.lit("0")
    )
    fractional_part = F.regexp_extract(text, r"\.([0-9]*[1-9])", 1)
    return F.when(text.rlike(r"\A[1-9][0-9]*+\z"), text).when(
        text.rlike(_DECIMAL_PATTERN), F.concat(integer_part, fractional_part)
    )


def _remove_chars(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text
