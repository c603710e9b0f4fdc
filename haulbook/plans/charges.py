"""Analyses of charge lines and their proration across road legs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_CODES, CHARGE_COLUMNS
from haulbook.functions.dates import truncate_to_month
from haulbook.functions.money import (
    TOTAL_TYPE,
    format_money,
    coalesce_to_zero,
    prorate,
    prorate_to_cents,
    total,
)
from haulbook.operators.charges import charge_totals, reported, pivot_charges
from haulbook.operators.combinations import skew_join
from haulbook.operators.intervals import keep_longest_periods
from haulbook.operators.joins import join_effective_periods, lookup, semi_join
from haulbook.operators.ordered import exact_quantiles
from haulbook.plans.lookups import get_plate_assignments
from haulbook.session import materialize, small_tasks
from haulbook.sources.tables import Source, open_tables


def charges_widen(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot charges into six columns per shipment, with one row per combination if codes repeat."""
    tables = open_tables(spark, source)
    return pivot_charges(tables.shipments, tables.charges)


def leg_charge_proration(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each reported charge line across its shipment's legs, as a number and as text."""
    tables = open_tables(spark, source)
    receivables_df = tables.shipments.select("processo_id", "vr_receber")
    return (
        skew_join(reported(tables.charges), tables.legs, "processo_id", receivables_df)
        .select(
            "processo_id",
            "equipamento_tracao",
            "vr_total",
            "comp_valor_id",
            "vl_comp",
            prorate("vl_comp", "vr_total", "vr_receber").alias("share"),
        )
        .withColumn("share_text", format_money("share"))
    )


def proration_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile leg totals with each billable shipment's receivable and report misallocation."""
    tables = open_tables(spark, source)
    leg_totals_df = tables.legs.groupBy("processo_id").agg(
        total("vr_total").alias("legs_total")
    )
    charge_totals_df = (
        reported(tables.charges)
        .groupBy("processo_id")
        .agg(total("vl_comp").alias("charged"))
    )
    receivable = F.col("vr_receber")
    balance_status = (
        F.when(F.isnull("legs_total"), "no_legs")
        .when(receivable.isNull(), "no_receivable")
        .when(receivable == 0, "zero_receivable")
        .when(F.col("legs_total") == receivable, "balanced")
        .when(F.col("legs_total") < receivable, "under")
        .otherwise("over")
    )
    return (
        tables.billable.join(leg_totals_df, "processo_id", "left")
        .join(charge_totals_df, "processo_id", "left")
        .withColumn("allocated", prorate_to_cents("charged", "legs_total", receivable))
        .select(
            "processo_id",
            coalesce_to_zero("legs_total").alias("legs_total"),
            coalesce_to_zero("charged").alias("charges_total"),
            "allocated",
            (coalesce_to_zero("charged") - F.col("allocated"))
            .cast(TOTAL_TYPE)
            .alias("unallocated"),
            balance_status.alias("verdict"),
        )
    )


def repeated_charge_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shipments with repeated charge codes and the resulting fan-out of report rows."""
    tables = open_tables(spark, source)
    amount_counts_df = (
        reported(tables.charges)
        .groupBy("processo_id", "comp_valor_id", "vl_comp")
        .count()
    )
    code_conditions = {
        code: F.col("comp_valor_id") == code for code in sorted(CHARGE_CODES)
    }
    repeated_codes = [
        F.when(F.sum(F.when(is_code, F.col("count"))) > 1, str(code))
        for code, is_code in code_conditions.items()
    ]
    fanout_factors = [
        F.greatest(F.count_if(is_code), F.lit(1))
        for is_code in code_conditions.values()
    ]
    fanout_df = amount_counts_df.groupBy("processo_id").agg(
        F.concat_ws(",", *repeated_codes).alias("repeated_codes"),
        F.sum("count").alias("lines"),
        F.sum(F.col("count") - 1).alias("equal_lines"),
        math.prod(fanout_factors).alias("combinations"),
    )
    repeated_df = fanout_df.filter(F.col("repeated_codes") != "")
    with small_tasks(tables.charges):
        return materialize(
            repeated_df.join(tables.shipments, "processo_id", "left_semi")
        )


def merged_leg_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the leg value omitted from the report when identical legs are deduplicated."""
    tables = open_tables(spark, source)
    duplicate_legs_df = (
        tables.legs.groupBy("processo_id", "equipamento_tracao", "vr_total")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    hidden_value = coalesce_to_zero(F.col("vr_total") * (F.col("copies") - 1))
    return semi_join(duplicate_legs_df, tables.billable, "processo_id").withColumn(
        "hidden_value", hidden_value
    )


def charge_outliers(
    spark: SparkSession, source: Source, factor: int = 10, min_group_size: int = 20
) -> DataFrame:
    """Return charges above ``factor`` times the exact median for their customer and charge code."""
    tables = open_tables(spark, source)
    group_cols = ["pessoa_cliente_id", "comp_valor_id"]
    amounts_df = materialize(
        tables.charges.groupBy("processo_id", "comp_valor_id")
        .agg(total("vl_comp").alias("amount"))
        .filter(F.col("amount") > 0)
        .transform(
            lookup,
            tables.billable.select("processo_id", group_cols[0]),
            "processo_id",
            "inner",
        )
        .dropna(subset=group_cols)
    )
    medians_df = exact_quantiles(
        amounts_df, "amount", group_cols, {"median": Fraction(1, 2)}
    )
    return (
        lookup(
            amounts_df,
            medians_df.filter(F.col("group_size") >= min_group_size),
            group_cols,
            "inner",
        )
        .filter(F.col("amount") > F.col("median") * factor)
        .select(
            "processo_id",
            "comp_valor_id",
            group_cols[0],
            "amount",
            "median",
            "group_size",
        )
    )


def business_line_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Sum prorated charges by month, vehicle business line and shipment business line.

    Each leg is counted once: where assignments overlap, the one with the latest start date is used.
    Shares are pre-aggregated by plate and day before joining to assignments, so a frequently used
    plate is looked up once per day rather than once per leg.
    """
    tables = open_tables(spark, source)
    shipments_df = tables.dated_billable.select(
        "processo_id",
        "day",
        "vr_receber",
        F.col("tipo_negocio_id").alias("shipment_line_id"),
    ).join(charge_totals(tables.charges), "processo_id", "left")
    shares = {
        name: prorate_to_cents(name, "vr_total", "vr_receber")
        for name in CHARGE_COLUMNS
    }
    sums = [total(name).alias(name) for name in CHARGE_COLUMNS]
    daily_df = (
        lookup(tables.legs, shipments_df, "processo_id", "inner")
        .withColumns(shares)
        .groupBy("equipamento_tracao", "day", "shipment_line_id")
        .agg(F.count("*").alias("legs"), *sums)
    )
    assignment_keys = ["equipamento_tracao", "tipo_negocio_id"]
    assignments_df = get_plate_assignments(tables).dropna(subset=assignment_keys)
    assignments_df = keep_longest_periods(
        assignments_df, assignment_keys, "dt_inicio", "dt_final"
    )
    latest_line_id = F.min(F.struct(F.datediff("day", "dt_inicio"), "tipo_negocio_id"))[
        "tipo_negocio_id"
    ]
    return (
        join_effective_periods(daily_df, assignments_df, "equipamento_tracao")
        .groupBy(*daily_df.columns)
        .agg(latest_line_id.alias("vehicle_line_id"))
        .groupBy(
            truncate_to_month("day").alias("month"),
            "vehicle_line_id",
            "shipment_line_id",
        )
        .agg(F.sum("legs").alias("legs"), *sums)
    )
