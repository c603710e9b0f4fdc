"""Billing periods and parsing of user-entered dates."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date

# Day, month and four-digit year, separated by hyphens or slashes.
DAY_FIRST_PATTERN = r"([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})"


def parse_day(text: object) -> date:
    """Parse a day-first date such as ``01/02/2025`` or ``1-2-2025``, or raise ``ValueError``."""
    match = isinstance(text, str) and re.fullmatch(DAY_FIRST_PATTERN, text)
    if not match:
        raise ValueError(f"{text!r} is not written as DD-MM-YYYY or DD/MM/YYYY")
    day, month, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a date: {error}") from None


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse a period from two day-first dates, raising ``ValueError`` for an invalid date."""
        return cls(parse_day(start), parse_day(end))

    @property
    def label(self) -> str:
        """The period formatted for file names, such as ``01-02-2024_a_30-11-2025``."""
        return f"{self.start:%d-%m-%Y}_a_{self.end:%d-%m-%Y}"

    def whole_months(self) -> Period:
        """Return the period expanded to whole calendar months."""
        last_day = calendar.monthrange(self.end.year, self.end.month)[1]
        return Period(self.start.replace(day=1), self.end.replace(day=last_day))

    def quarters(self) -> list[Period]:
        """Return the full calendar quarters that overlap the period."""
        all_quarters = (
            Period(date(year, month, 1), date(year, month + 2, 1)).whole_months()
            for year in range(self.start.year, self.end.year + 1)
            for month in (1, 4, 7, 10)
        )
        return [
            quarter
            for quarter in all_quarters
            if max(quarter.start, self.start) <= min(quarter.end, self.end)
        ]
