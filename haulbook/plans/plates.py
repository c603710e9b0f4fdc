"""Analyses that reconcile the plates on billed legs against the plates recorded by the tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.functions.dates import truncate_to_month
from haulbook.functions.identifiers import (
    PLATE_LENGTH,
    clean_plate,
    in_old_pattern,
    is_plate_present,
    is_one_edit_apart,
)
from haulbook.operators.graph import connected_components
from haulbook.operators.joins import lookup
from haulbook.operators.reconcile import (
    check_plates,
    get_first_plate_per_trip,
    outcome_counts,
    get_tracker_trip_records,
)
from haulbook.operators.rows import count_where
from haulbook.plans.lookups import (
    get_leg_plates,
    filter_shipments_with_trip,
    with_trip_key,
)
from haulbook.sources.tables import Source, Tables, open_tables


def check_leg_plates(tables: Tables) -> DataFrame:
    """Return each leg with its shipment and plate status. Shipments without legs get one row."""
    legs = tables.shipment_legs(with_trip_key)
    cleaned = legs.withColumn("plate", clean_plate("equipamento_tracao"))
    return check_plates(
        cleaned, get_first_plate_per_trip(tables.tracker), spread_by="processo_id"
    )


def get_comparable_legs(tables: Tables) -> DataFrame:
    """Return the legs whose status is ``ok`` or ``mismatch``, with a boolean ``mismatch`` flag."""
    tracked = lookup(
        filter_shipments_with_trip(tables.shipments),
        get_first_plate_per_trip(tables.tracker),
        "trip_key",
        "inner",
    )
    legs = lookup(get_leg_plates(tables), tracked, "processo_id", "inner")
    return legs.withColumn("mismatch", F.col("plate") != F.col("tracker_plate"))


def plate_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each leg's plate with the first plate that the tracker recorded for its trip."""
    checked = check_leg_plates(open_tables(spark, source))
    return checked.select("processo_id", "viagem", "plate", "tracker_plate", "status")


def tracker_first_plate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tracker's first plate per trip. ``plates`` > 1 indicates conflicting records."""
    return (
        get_tracker_trip_records(open_tables(spark, source).tracker)
        .groupBy("trip_key", "tracker_plate")
        .agg(F.min("linha").alias("first"), F.count("*").alias("rows"))
        .groupBy("trip_key")
        .agg(
            F.min("first").alias("linha"),
            F.min_by("tracker_plate", "first").alias("plate"),
            F.sum("rows").alias("row_count"),
            *count_where(plates=F.col("tracker_plate") != ""),
        )
    )


def reconciliation_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count plate check outcomes and compute the mismatch rate by branch and month."""
    return (
        check_leg_plates(open_tables(spark, source))
        .groupBy("filial_id", truncate_to_month("day").alias("month"))
        .agg(F.count("*").alias("row_count"), *outcome_counts())
        .withColumn(
            "mismatch_rate", F.try_divide("mismatch", F.col("ok") + F.col("mismatch"))
        )
    )


def top_mismatch_plates(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` billed plates with the most tracker mismatches in each branch.

    Spark applies the limit in every task before the shuffle, so a large branch shuffles few rows.
    """
    rank_window = Window.partitionBy("filial_id").orderBy(
        F.desc("mismatches"), "checked", "plate"
    )
    return (
        get_comparable_legs(open_tables(spark, source))
        .groupBy("filial_id", "plate")
        .agg(F.count_if("mismatch").alias("mismatches"), F.count("*").alias("checked"))
        .filter(F.col("mismatches") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("filial_id", "place", "plate", "mismatches", "checked")
    )


def plate_mismatch_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each mismatch by its likeliest cause, to separate typos from different trucks."""
    tables = open_tables(spark, source)
    columns = ["processo_id", "plate", "viagem", "tracker_plate"]
    mismatches = (
        get_comparable_legs(tables)
        .filter("mismatch")
        .select(*columns, "trip_key")
        .distinct()
    )
    trip_plates = get_tracker_trip_records(tables.tracker).select(
        "trip_key",
        F.col("tracker_plate").alias("plate"),
        F.lit(True).alias("seen_later"),
    )
    shipment_plates = get_leg_plates(tables).select(
        "processo_id",
        F.col("plate").alias("tracker_plate"),
        F.lit(True).alias("billed_too"),
    )
    dot = F.lit(".")
    cause = (
        F.when(~is_plate_present("tracker_plate"), "tracker_blank")
        .when(F.col("seen_later"), "later_tracker_row")
        .when(F.replace("plate", dot) == F.replace("tracker_plate", dot), "punctuation")
        .when(
            in_old_pattern("plate") == in_old_pattern("tracker_plate"), "plate_pattern"
        )
        .when(is_one_edit_apart("plate", "tracker_plate"), "one_character")
        .when(F.col("billed_too"), "other_leg")
        .otherwise("different_truck")
    )
    enriched = lookup(mismatches, trip_plates.distinct(), ["trip_key", "plate"])
    enriched = lookup(
        enriched, shipment_plates.distinct(), ["processo_id", "tracker_plate"]
    )
    return enriched.select(*columns, cause.alias("cause"))


def plate_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group spelling variants of the same plate, using the most frequent one as canonical.

    A billed plate and its trip's tracker plate are aliases if they differ in a single position.
    """
    tables = open_tables(spark, source)
    is_full_length = (F.length("a") == PLATE_LENGTH) & (F.length("b") == PLATE_LENGTH)
    alias_edges = (
        get_comparable_legs(tables)
        .filter("mismatch")
        .select(F.col("plate").alias("a"), F.col("tracker_plate").alias("b"))
        .filter(is_full_length & is_one_edit_apart("a", "b"))
    )
    plate_counts = (
        get_leg_plates(tables).groupBy("plate").agg(F.count("*").alias("uses"))
    )
    members = connected_components(alias_edges).withColumnRenamed("node", "plate")
    members = members.join(plate_counts, "plate", "left").fillna({"uses": 0})
    groups = members.groupBy("origin").agg(
        F.min(F.struct(-F.col("uses"), "plate"))["plate"].alias("canonical"),
        F.count("*").alias("group_size"),
    )
    return lookup(members, groups, "origin", "inner").drop("origin")
