"""Column expressions for parsing URLs and extracting linked hosts from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.llm.expressions import lower_ascii, to_valid_text

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Comments and scripts are matched only to skip them; group 1 captures a followable link's host.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+))"""
)


def extract_host(url: str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or empty."""
    return lower_ascii(F.regexp_extract(to_valid_text(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: str) -> Column:
    """Extract the path, from the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(to_valid_text(url), _HOST_AND_PATH_PATTERN, 2)


def extract_linked_hosts(html: str) -> Column:
    """Extract the distinct hosts from a page's anchor tags, excluding ``nofollow`` links."""
    hosts = F.array_remove(
        F.regexp_extract_all(to_valid_text(html), F.lit(_LINK_PATTERN), 1), ""
    )
    return F.array_distinct(F.transform(hosts, lower_ascii))
