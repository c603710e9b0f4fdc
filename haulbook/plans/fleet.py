"""Fleet analyses: plate matching and vehicle assignments to business lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.functions.identifiers import clean_plate, is_plate_present
from haulbook.operators.intervals import merge_periods
from haulbook.operators.joins import join_effective_periods, lookup, anti_join
from haulbook.operators.rows import first_per_key
from haulbook.period import Period
from haulbook.plans.lookups import with_business_line_name
from haulbook.sources.tables import Source, Tables, open_tables

# Date range covered by the transport system.
BOOKING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))


def join_legs_to_vehicles(tables: Tables) -> DataFrame:
    """Left join shipment legs to vehicles on the exact plate.

    A shipment without legs yields one row with null leg columns.
    """
    legs = tables.shipment_legs(
        lambda df: with_business_line_name(df, tables, "nm_local_op")
    )
    legs = legs.select(
        "processo_id", "equipamento_tracao", "vr_total", "day", "nm_local_op"
    )
    return lookup(legs, tables.vehicles, "equipamento_tracao", spread_by="processo_id")


def join_legs_to_assignments(tables: Tables) -> DataFrame:
    """Extend :func:`join_legs_to_vehicles` with every assignment effective on the shipment date."""
    legs = join_legs_to_vehicles(tables)
    return join_effective_periods(
        legs, tables.assignments, "equipamento_id", spread_by="processo_id"
    )


def leg_business_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each leg's vehicle and shipment business lines as of the shipment date."""
    tables = open_tables(spark, source)
    return with_business_line_name(
        join_legs_to_assignments(tables), tables, "nm_negocio"
    ).select(
        "processo_id",
        "day",
        "equipamento_tracao",
        "equipamento_id",
        "nm_negocio",
        "nm_local_op",
    )


def assignment_timeline(
    spark: SparkSession, source: Source, period: Period = BOOKING_PERIOD
) -> DataFrame:
    """Build a timeline of each vehicle's business lines, flagging gaps and overlaps.

    Gaps leave the business line blank in report rows, and overlaps duplicate those rows.

    Once each line's periods are merged, the set of active lines changes only on a period's start
    date or the day after its end date. The timeline is split at those boundaries, which avoids
    exploding periods into one row per day.
    """
    tables = open_tables(spark, source)
    vehicles = tables.vehicles.select("equipamento_id")
    clipped_periods = tables.assignments.dropna(
        subset=["tipo_negocio_id", "dt_inicio"]
    ).withColumns(
        {
            "dt_inicio": F.greatest("dt_inicio", F.lit(period.start)),
            "dt_final": F.least("dt_final", F.lit(period.end)),
        }
    )
    merged_periods = merge_periods(
        clipped_periods, ["equipamento_id", "tipo_negocio_id"], "dt_inicio", "dt_final"
    )
    boundaries = F.explode(F.array("dt_inicio", F.date_add("dt_final", 1))).alias(
        "first_day"
    )
    vehicle_window = Window.partitionBy("equipamento_id").orderBy("first_day")
    next_boundary = F.lead("first_day").over(vehicle_window)
    segments = (
        merged_periods.select("equipamento_id", boundaries)
        .unionByName(vehicles.withColumn("first_day", F.lit(period.start)))
        .filter(F.col("first_day") <= period.end)
        .distinct()
        .withColumn(
            "last_day", F.coalesce(F.date_sub(next_boundary, 1), F.lit(period.end))
        )
        .join(vehicles, "equipamento_id", "left_semi")
    )
    state = F.when(F.size("lines") == 0, "gap").when(F.size("lines") == 1, "single")
    return (
        join_effective_periods(
            segments, merged_periods, "equipamento_id", day="first_day"
        )
        .groupBy(*segments.columns)
        .agg(F.array_sort(F.collect_list("tipo_negocio_id")).alias("lines"))
        .withColumn("state", state.otherwise("overlap"))
    )


def unregistered_plates(spark: SparkSession, source: Source) -> DataFrame:
    """Find leg plates that match no vehicle and fuzzy-match each to the likeliest registered one.

    Plates that differ in one position are equal once that position is deleted. Vehicles are
    counted per deletion variant and joined on it, which avoids comparing plates pairwise.
    """
    tables = open_tables(spark, source)
    plate_counts = (
        tables.legs.dropna(subset="equipamento_tracao")
        .groupBy("equipamento_tracao")
        .count()
    )
    unmatched = anti_join(plate_counts, tables.vehicles, "equipamento_tracao")
    plate = clean_plate("equipamento_tracao")
    registered_variants = (
        tables.vehicles.withColumn("plate", plate)
        .filter(F.col("plate") != "")
        .select("equipamento_id", _plate_deletion_variants())
        .groupBy("position", "rest")
        .agg(F.count("*").alias("vehicles"), F.min("equipamento_id").alias("lowest_id"))
    )
    unmatched_variants = (
        unmatched.withColumn("plate", plate)
        .filter(is_plate_present("plate"))
        .select("*", _plate_deletion_variants())
    )
    candidate_matches = (
        lookup(unmatched_variants, registered_variants, ["position", "rest"], "inner")
        .groupBy("equipamento_tracao", (F.col("position") > 0).alias("differs"))
        .agg(
            F.sum("vehicles").alias("candidates"),
            F.min("lowest_id").alias("equipamento_id"),
        )
    )
    best_matches = first_per_key(candidate_matches, ["equipamento_tracao"], "differs")
    mismatch_kind = (
        F.when(~is_plate_present(plate), "blank")
        .when(~F.col("differs"), "spelling")
        .when(F.col("differs"), "one_character")
        .otherwise("unknown")
    )
    return unmatched.join(best_matches, "equipamento_tracao", "left").select(
        "equipamento_tracao",
        F.col("count").alias("legs"),
        mismatch_kind.alias("kind"),
        F.zeroifnull("candidates").alias("candidates"),
        "equipamento_id",
    )


def _plate_deletion_variants() -> Column:
    """Explode ``plate`` into its full value (position 0) and each single-character deletion."""

    def build_variant(position: Column) -> Column:
        remainder = F.concat(
            F.left("plate", position - 1), F.substr("plate", position + 1)
        )
        return F.struct(position.alias("position"), remainder.alias("rest"))

    return F.inline(F.transform(F.sequence(F.lit(0), F.length("plate")), build_variant))
