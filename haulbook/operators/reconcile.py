"""Reconciliation of billed license plates against the plates the tracker recorded for each trip."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.conventions import PLATE_MESSAGES
from haulbook.functions.identifiers import clean_plate, is_plate_present, trip_key
from haulbook.operators.joins import lookup
from haulbook.operators.rows import count_where, with_pushdown_barrier

OUTCOMES = ("ok", "trip_not_tracked", "no_trip", "no_plate", "mismatch")
NOT_CHECKED = "not_checked"


@dataclass(frozen=True)
class SystemNames:
    """Display names of the transport system and the trip tracker in audit messages."""

    source: str = "TMS"
    tracker: str = "rastreador"

    def fill(self, template: str) -> str:
        """Format a message template with the two system names."""
        return template.format(source=self.source, tracker=self.tracker)


def with_tracker_keys(tracker_df: DataFrame) -> DataFrame:
    """Add ``trip_key`` (null for an invalid ``id``) and the normalized ``tracker_plate``."""
    keyed_df = with_pushdown_barrier(tracker_df, "trip_key", trip_key("id"))
    return keyed_df.withColumn("tracker_plate", clean_plate("placa"))


def get_tracker_trip_records(tracker_df: DataFrame) -> DataFrame:
    """Return tracker rows with a valid trip id, adding ``trip_key`` and ``tracker_plate``."""
    return with_tracker_keys(tracker_df).filter(F.col("trip_key").isNotNull())


def get_first_plate_per_trip(
    tracker_df: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``tracker_plate`` of each trip's first row, even if it is blank.

    ``scope_cols`` lists the columns that distinguish separate exports, such as the folder.
    """
    first_plate = F.min_by("tracker_plate", "linha").alias("tracker_plate")
    return (
        get_tracker_trip_records(tracker_df)
        .groupBy(*scope_cols, "trip_key")
        .agg(first_plate)
    )


def check_plates(
    df: DataFrame,
    plates_df: DataFrame,
    scope_cols: Sequence[str] = (),
    spread_by: str | None = None,
) -> DataFrame:
    """Compare each row's normalized ``plate`` with the tracker plate for its ``trip_key``.

    Adds ``status``, one of :data:`OUTCOMES`, and ``tracker_plate``, which is null unless the two
    were compared. ``plates_df`` must have one row per trip, as returned by
    :func:`get_first_plate_per_trip`, so the row count is preserved.
    """
    lookup_df = plates_df.select(*scope_cols, "trip_key", "tracker_plate")
    joined_df = lookup(df, lookup_df, [*scope_cols, "trip_key"], spread_by=spread_by)
    status = (
        F.when(F.isnull("trip_key"), "no_trip")
        .when(~is_plate_present("plate"), "no_plate")
        .when(F.isnull("tracker_plate"), "trip_not_tracked")
        .when(F.col("plate") == F.col("tracker_plate"), "ok")
        .otherwise("mismatch")
    )
    compared_plate = F.when(is_plate_present("plate"), F.col("tracker_plate"))
    return joined_df.withColumns({"status": status, "tracker_plate": compared_plate})


def plate_status_message(system_names: SystemNames = SystemNames()) -> Column:
    """Return the user-facing message for a checked row's ``status``."""

    def render_message(template: str) -> Column:
        parts = [F.lit(system_names.fill(part)) for part in template.split("{plate}")]
        return (
            F.concat(parts[0], "tracker_plate", parts[1])
            if len(parts) > 1
            else parts[0]
        )

    status = F.col("status")
    return F.coalesce(
        *[
            F.when(status == name, render_message(template))
            for name, template in PLATE_MESSAGES.items()
        ]
    )


def outcome_counts() -> list[Column]:
    """Return one count aggregate per outcome. Unchecked rows are not counted."""
    return count_where(**{outcome: F.col("status") == outcome for outcome in OUTCOMES})
