"""Per-stage queries for the audit, applied to every leg of every shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.joins import anti_join
from haulbook.operators.reconcile import (
    get_first_plate_per_trip,
    get_tracker_trip_records,
)
from haulbook.operators.rules import RULE_KEY, classify
from haulbook.plans.audit import summarize_audit, with_plate_check
from haulbook.plans.labels import with_rule_key
from haulbook.plans.lookups import filter_shipments_with_trip, with_trip
from haulbook.sources.tables import Source, Tables, open_tables


def shipment_operations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's rule key and the operation assigned by the matching rule."""
    return _classify_shipments(open_tables(spark, source)).select(
        "processo_id", *RULE_KEY, "operacao"
    )


def shipment_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's billing label with the operation and note it is derived from."""
    classified_shipments = _classify_shipments(open_tables(spark, source))
    return classified_shipments.select(
        "processo_id", "operacao", "dc_observacao", "apontamento"
    )


def trip_plates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookup table for the plate check: the first tracker plate of each trip."""
    return get_first_plate_per_trip(open_tables(spark, source).tracker)


def untracked_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shipments that reference a trip missing from the tracker."""
    tables = open_tables(spark, source)
    shipments_with_trip = filter_shipments_with_trip(tables.shipments)
    return anti_join(
        shipments_with_trip, get_tracker_trip_records(tables.tracker), "trip_key"
    ).select("processo_id", "viagem")


def leg_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each leg with its plate check status and user-facing message."""
    tables = open_tables(spark, source)
    return with_plate_check(_legs(tables), tables.tracker)


def leg_messages_without_tracker(spark: SparkSession, source: Source) -> DataFrame:
    """Return each leg's status and message when no tracker export is available."""
    return with_plate_check(_legs(open_tables(spark, source)), None)


def message_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the legs per plate check message."""
    return (
        leg_messages(spark, source)
        .groupBy("validar_placa")
        .agg(F.count("*").alias("row_count"))
    )


def outcome_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the audit summary: counts of all rows, rows with a trip and the five outcomes."""
    return summarize_audit(leg_messages(spark, source))


def _classify_shipments(tables: Tables) -> DataFrame:
    return classify(with_rule_key(tables.shipments, tables), tables.rules)


def _legs(tables: Tables) -> DataFrame:
    return tables.shipment_legs(with_trip).select(
        "processo_id", "equipamento_tracao", "viagem"
    )
