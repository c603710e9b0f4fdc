"""Fast profiling of the full dataset using mergeable sketches and partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.dates import truncate_to_month
from haulbook.functions.identifiers import clean_plate
from haulbook.operators.joins import lookup
from haulbook.operators.rows import rollup_with_total, union_by_name
from haulbook.plans.lookups import get_leg_plates, with_trip
from haulbook.sources.tables import Source, open_tables

# A HyperLogLog (HLL) sketch with 2^14 buckets has a standard error of about 0.8%.
_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_trips_plates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct trips and plates billed per branch and month, with subtotals.

    HLL sketches are built once per branch and month and merged for the subtotals.
    """
    tables = open_tables(spark, source)
    group_keys = ["filial_id", "month"]
    shipments = tables.billable.withColumn("month", truncate_to_month("day")).dropna(
        subset=group_keys
    )
    trip_sketches = (
        with_trip(shipments)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("shipments"),
            F.hll_sketch_agg("viagem", _SKETCH_BITS).alias("trips"),
        )
    )
    plate_sketches = (
        lookup(get_leg_plates(tables), shipments, "processo_id", "inner")
        .groupBy(*group_keys)
        .agg(F.hll_sketch_agg("plate", _SKETCH_BITS).alias("plates"))
    )

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column, True)).alias(
            sketch_column
        )

    return rollup_with_total(
        union_by_name(trip_sketches, plate_sketches),
        group_keys,
        F.zeroifnull(F.sum("shipments")).alias("shipments"),
        estimate_distinct("trips"),
        estimate_distinct("plates"),
    ).drop("level")


def approx_charge_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per shipment business line and charge code."""
    tables = open_tables(spark, source)
    shipments = tables.billable.select("processo_id", "tipo_negocio_id")
    quantiles = F.percentile_approx(
        "vl_comp", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(tables.charges.dropna(), shipments, "processo_id", "inner")
        .groupBy("tipo_negocio_id", "comp_valor_id")
        .agg(
            F.count("*").alias("lines"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_frequent_plates(
    spark: SparkSession, source: Source, share: float = 0.0045
) -> DataFrame:
    """Find plates entered on at least ``share`` of the legs with a plate (likely placeholders).

    No sketch is needed: each task pre-aggregates its legs to one count per raw plate, and there
    are few plates relative to legs, so an exact count costs little more than an estimate.
    """
    plate_counts = (
        open_tables(spark, source)
        .legs.groupBy("equipamento_tracao")
        .count()
        .groupBy(clean_plate("equipamento_tracao").alias("plate"))
        .agg(F.sum("count").alias("legs"))
        .filter(F.col("plate") != "")
    )
    return plate_counts.filter(
        F.col("legs") >= plate_counts.agg(F.sum("legs") * share).scalar()
    )
