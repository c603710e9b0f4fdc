"""String expressions. Whitespace always means Unicode whitespace."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.conventions import CUSTOMER_LABEL_LENGTH

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` keeps."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize(text: ColumnOrName) -> Column:
    """Strip and upper-case; null becomes the empty string."""
    return F.upper(strip(F.coalesce(text, F.lit(""))))


def words(text: ColumnOrName) -> Column:
    """Split on whitespace into an ordered array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of ``pattern``; null if it is unmatched or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_word_before(text: ColumnOrName, keyword: str) -> Column:
    """Extract the first word that is followed by the standalone word ``keyword``, else null."""
    return regexp_extract_or_null(
        text, rf"(?U)(?<!\S)(\S++)\s++{re.escape(keyword)}(?!\S)"
    )


def starts_with_any(text: ColumnOrName, prefixes: ColumnOrName) -> Column:
    """Check whether the text starts with any element of the array ``prefixes``; never null."""
    has_prefix = F.exists(prefixes, lambda prefix: as_column(text).startswith(prefix))
    return F.coalesce(has_prefix, F.lit(False))


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Check for a substring, ignoring case but not accents. ``%`` and ``_`` match literally."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def full_customer_label(name: ColumnOrName, tax_id: ColumnOrName) -> Column:
    """Concatenate the trade name and tax id with a space; null if either is null."""
    return F.concat(name, F.lit(" "), tax_id)


def customer_label(name: ColumnOrName, tax_id: ColumnOrName) -> Column:
    """Build the truncated customer label used in reports and audit rules."""
    return F.substring(full_customer_label(name, tax_id), 1, CUSTOMER_LABEL_LENGTH)
