"""Trip analyses: billing per trip and reconciliation against the tracker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_COLUMNS
from haulbook.functions.identifiers import is_plate_present
from haulbook.functions.money import total
from haulbook.functions.notes import has_trip_number, trip_numbers
from haulbook.operators.graph import connected_components, add_hops_from_origin
from haulbook.operators.intervals import (
    to_interval,
    merge_sessions,
    build_session_fragments,
)
from haulbook.operators.joins import lookup, anti_join
from haulbook.operators.ordered import with_preceding_aggregates
from haulbook.operators.reconcile import get_tracker_trip_records
from haulbook.operators.rows import first_per_key, union_by_name
from haulbook.plans.invoices import statement
from haulbook.plans.lookups import get_leg_plates, filter_shipments_with_trip
from haulbook.session import materialize
from haulbook.sources.tables import Source, is_billable, open_tables


def trips_not_tracked(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed trips that have no tracker record, with their billed amounts."""
    tables = open_tables(spark, source)
    billed_df = (
        filter_shipments_with_trip(tables.billable)
        .groupBy("viagem")
        .agg(
            F.count("*").alias("shipments"),
            total("vr_receber").alias("amount"),
            F.min("day").alias("first_day"),
        )
        .withColumn("trip_key", F.col("viagem").cast("string"))
    )
    return anti_join(
        billed_df, get_tracker_trip_records(tables.tracker), "trip_key"
    ).drop("trip_key")


def tracked_trips_unbilled(spark: SparkSession, source: Source) -> DataFrame:
    """Return tracked trips that no billable shipment references, indicating lost revenue."""
    tables = open_tables(spark, source)
    tracked_df = get_tracker_trip_records(tables.tracker).select(
        "trip_key", "linha", "tracker_plate", "dt_registro"
    )
    shipment_counts_df = (
        filter_shipments_with_trip(tables.shipments)
        .groupBy("trip_key")
        .agg(F.count("*").alias("shipments"), F.count_if(is_billable()).alias("billed"))
    )
    return (
        first_per_key(tracked_df, ["trip_key"], "linha")
        .join(shipment_counts_df, "trip_key", "left")
        .filter(F.zeroifnull("billed") == 0)
        .select(
            "trip_key",
            F.col("tracker_plate").alias("plate"),
            "dt_registro",
            F.zeroifnull("shipments").alias("unbillable_shipments"),
        )
    )


def trips_billed_twice(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments that duplicate an earlier shipment's customer, trip and amount."""
    duplicate_keys = ["pessoa_cliente_id", "viagem", "vr_receber"]
    billed_df = filter_shipments_with_trip(open_tables(spark, source).billable).filter(
        F.col("vr_receber") > 0
    )
    originals_df = (
        billed_df.groupBy(*duplicate_keys)
        .agg(
            F.count("*").alias("shipments"),
            F.min("processo_id").alias("original_id"),
            F.min_by("day", "processo_id").alias("original_day"),
            F.min_by("cte_id", "processo_id").alias("original_cte_id"),
        )
        .filter(F.col("shipments") > 1)
    )
    same_waybill = F.coalesce(F.col("cte_id") == F.col("original_cte_id"), F.lit(False))
    return (
        lookup(billed_df, originals_df, duplicate_keys, "inner")
        .filter(F.col("processo_id") != F.col("original_id"))
        .select(
            "processo_id",
            "original_id",
            "viagem",
            "vr_receber",
            F.datediff("day", "original_day").alias("days_apart"),
            same_waybill.alias("same_waybill"),
        )
    )


def trip_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate billing into one row per trip: the haul plus later waiting or unloading charges."""
    tables = open_tables(spark, source)
    billed_df = filter_shipments_with_trip(tables.billable)
    plate_counts_df = (
        lookup(
            get_leg_plates(tables),
            billed_df.select("processo_id", "viagem"),
            "processo_id",
            "inner",
        )
        .groupBy("viagem")
        .agg(F.count_distinct("plate").alias("plates"))
    )
    return (
        statement(billed_df, tables.charges, "viagem")
        .join(plate_counts_df, "viagem", "left")
        .fillna({"plates": 0})
        .select(
            "viagem",
            "shipments",
            "first_day",
            "last_day",
            "amount",
            "plates",
            *CHARGE_COLUMNS,
        )
    )


def linked_trip_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Trace redeliveries and returns to their original trip using the trip references in notes."""
    shipments_df = open_tables(spark, source).shipments
    trip_refs_df = shipments_df.select(trip_numbers("dc_observacao").alias("trips"))
    edges_df = trip_refs_df.select(
        F.get("trips", 0).alias("a"), F.explode_outer("trips").alias("b")
    )
    edges_df = materialize(edges_df.filter(F.col("a") != F.col("b")))
    nodes_df = add_hops_from_origin(edges_df, connected_components(edges_df))
    component_sizes_df = nodes_df.groupBy("origin").agg(F.count("*").alias("trips"))
    return lookup(nodes_df, component_sizes_df, "origin", "inner").withColumnRenamed(
        "node", "viagem"
    )


def missing_trip_recovery(
    spark: SparkSession, source: Source, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Find each truck's latest trip within ``lookback`` for shipments with no trip in their note.

    A range join of shipments to tracker records would approach a cross join on a hot plate, so
    this runs a sweep line over each plate's events instead. A trip is active from its first record
    until ``lookback`` after its last, so a running sum gives the number of candidate trips and a
    running maximum gives the latest record.
    """
    tables = open_tables(spark, source)
    records_df = get_tracker_trip_records(tables.tracker).withColumnRenamed(
        "tracker_plate", "plate"
    )
    records_df = records_df.filter(
        is_plate_present("plate") & F.isnotnull("dt_registro")
    )
    missing_trip_df = tables.shipments.filter(
        F.isnotnull("dt_processo") & ~has_trip_number("dc_observacao")
    )

    # "turn" breaks timestamp ties: tracker records (0), then shipments (1), then expirations (2).
    shipment_events_df = (
        lookup(get_leg_plates(tables), missing_trip_df, "processo_id", "inner")
        .select(
            "plate",
            F.col("dt_processo").alias("time"),
            F.lit(1).alias("turn"),
            "processo_id",
        )
        .distinct()
    )
    first_trip_key = F.min_by("trip_key", "linha").alias("trip_key")
    tracker_events_df = records_df.groupBy(
        "plate", F.col("dt_registro").alias("time")
    ).agg(
        F.lit(0).alias("turn"), F.struct("dt_registro", first_trip_key).alias("record")
    )
    session_keys = ["plate", "trip_key"]
    fragments_df = build_session_fragments(
        records_df, session_keys, "dt_registro", lookback
    )
    boundaries = [
        F.struct(
            event_time.alias("time"),
            F.lit(priority).alias("turn"),
            F.lit(delta).alias("change"),
        )
        for event_time, priority, delta in (
            (F.col("first_seen"), 0, 1),
            (F.col("last_seen") + to_interval(lookback), 2, -1),
        )
    ]
    boundary_events_df = merge_sessions(fragments_df, session_keys, lookback).select(
        *session_keys, F.inline(F.array(*boundaries))
    )

    timeline_df = with_preceding_aggregates(
        union_by_name(shipment_events_df, tracker_events_df, boundary_events_df),
        ["time", "turn", "processo_id", "trip_key"],
        ["plate"],
        sums={"candidates": "change"},
        maxima={"latest": "record"},
    )
    return (
        timeline_df.filter(F.isnotnull("processo_id"))
        .withColumn("latest", F.when(F.col("candidates") > 0, F.col("latest")))
        .select(
            "processo_id",
            "plate",
            "latest.trip_key",
            "latest.dt_registro",
            "candidates",
        )
    )
