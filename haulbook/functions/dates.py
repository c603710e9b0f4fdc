"""Date expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.text import ColumnOrName, as_column
from haulbook.period import DAY_FIRST_PATTERN, Period


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def in_period(day: ColumnOrName, period: Period) -> Column:
    """Check whether the date is within the period, inclusive. Supports predicate pushdown."""
    return as_column(day).between(period.start, period.end)


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a day-first date (``1-2-2025`` or ``01/02/2025`` is 1 February); null if invalid."""
    is_well_formed = as_column(text).rlike(rf"\A{DAY_FIRST_PATTERN}(?<!0000)\z")
    return F.when(is_well_formed, _to_iso_date_string(text).try_cast("date"))


def parse_report_day(text: ColumnOrName) -> Column:
    """Parse a date in the exact report format, ``DD-MM-YYYY``; null for anything else."""
    is_well_formed = as_column(text).rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    return F.when(is_well_formed, parse_day_first(text))


def format_day_first(day: ColumnOrName) -> Column:
    """Format a date as ``DD-MM-YYYY``."""
    return F.date_format(day, "dd-MM-yyyy")


def format_day_month(day: ColumnOrName) -> Column:
    """Format a date as ``DD/MM``."""
    return F.date_format(day, "dd/MM")


def quarter_label(day: ColumnOrName) -> Column:
    """The calendar quarter as file names spell it, such as ``01-01-2024_a_31-03-2024``."""
    quarter_start = F.trunc(day, "quarter")
    quarter_end = F.last_day(F.add_months(quarter_start, 2))
    return F.concat(
        format_day_first(quarter_start), F.lit("_a_"), format_day_first(quarter_end)
    )


def days_since_nearest(day: ColumnOrName, day_month: ColumnOrName) -> Column:
    """Return ``day`` minus the nearest date matching ``day_month`` (``DD/MM``), in days.

    Candidates come from the previous, same and next year, and ties resolve to the earlier
    date. The result is null if the date is invalid in all three years.
    """
    month_day = F.concat(
        F.lit("-"),
        F.substring(day_month, 4, 2),
        F.lit("-"),
        F.substring(day_month, 1, 2),
    )

    def build_candidate(year_offset: int) -> Column:
        year = F.lpad((F.year(day) + year_offset).cast("string"), 5, "0")
        lag = F.datediff(day, F.concat(year, month_day).try_cast("date"))
        sort_key = F.struct(
            F.abs(lag).alias("gap"), F.lit(year_offset).alias("years"), lag.alias("lag")
        )
        return F.when(lag.isNotNull(), sort_key)

    return F.least(build_candidate(-1), build_candidate(0), build_candidate(1))["lag"]


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp without time zone to fractional seconds since the Unix epoch."""
    since_epoch = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return since_epoch.cast("decimal(18,6)")


def _to_iso_date_string(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1")
