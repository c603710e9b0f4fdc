"""Analyses of invoices and receivables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_COLUMNS
from haulbook.functions.dates import truncate_to_month
from haulbook.functions.money import TOTAL_TYPE, coalesce_to_zero, total
from haulbook.operators.charges import charge_totals
from haulbook.operators.combinations import skew_join
from haulbook.operators.graph import connected_components
from haulbook.operators.joins import lookup
from haulbook.operators.keys import filter_by_keys
from haulbook.plans.controls import with_selection_verdict
from haulbook.plans.lookups import (
    get_invoice_receivable_links,
    get_latest_invoices,
    with_latest_invoice,
)
from haulbook.plans.report import DEFAULT_REQUEST, ReportRequest, select_shipments
from haulbook.session import materialize
from haulbook.sources.tables import Source, Tables, open_tables

# Date of the most recent accounting close.
CLOSING_DATE = date(2025, 12, 31)


def statement(shipments: DataFrame, charges: DataFrame, key: str) -> DataFrame:
    """Aggregate shipment count, date range, receivable amount and six charge totals by ``key``."""
    return (
        shipments.join(charge_totals(charges), "processo_id", "left")
        .groupBy(key)
        .agg(
            F.count("*").alias("shipments"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            total("vr_receber").alias("amount"),
            *[total(name).alias(name) for name in CHARGE_COLUMNS],
        )
    )


def shipment_latest_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's latest invoice and the number of invoices for its receivable."""
    tables = open_tables(spark, source)
    invoice_summary = (
        get_invoice_receivable_links(tables)
        .distinct()
        .groupBy("finreceber_id")
        .agg(F.max("fatura_id").alias("fatura_id"), F.count("*").alias("invoices"))
    )
    shipments = tables.shipments.select("processo_id", "finreceber_id")
    joined = lookup(
        shipments, invoice_summary, "finreceber_id", spread_by="processo_id"
    )
    return joined.fillna({"invoices": 0})


def invoice_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receivable amount and six charge totals of each invoice's shipments."""
    tables = open_tables(spark, source)
    invoiced = with_latest_invoice(tables.billable, tables).dropna(subset="fatura_id")
    return statement(invoiced, tables.charges, "fatura_id")


def uninvoiced_aging(
    spark: SparkSession, source: Source, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Aggregate uninvoiced billable shipments by customer and aging bucket."""
    tables = open_tables(spark, source)
    age = F.datediff(F.lit(as_of), "day")
    bucket = (
        F.when(age.isNull(), "undated")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        with_latest_invoice(tables.billable.filter(age.isNull() | (age >= 0)), tables)
        .filter(F.isnull("fatura_id"))
        .groupBy("pessoa_cliente_id", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("shipments"),
            total("vr_receber").alias("amount"),
            F.min("day").alias("oldest_day"),
        )
    )


def customer_monthly_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly billing per customer, with month-over-month change and year-to-date total.

    Gaps between a customer's active months are filled with zeros.
    """
    customer_key = "pessoa_cliente_id"
    customer_window = Window.partitionBy(customer_key).orderBy("month")
    fill_end = F.coalesce(
        F.add_months(F.lead("month").over(customer_window), -1), "month"
    )
    active_months = (
        open_tables(spark, source)
        .dated_billable.dropna(subset=customer_key)
        .groupBy(customer_key, truncate_to_month("day").alias("month"))
        .agg(F.count("*").alias("shipments"), total("vr_receber").alias("amount"))
        .withColumn("months", F.sequence("month", fill_end, F.expr("INTERVAL 1 MONTH")))
    )
    is_active = F.col("idle") == 0
    gap_filled = active_months.select(
        customer_key,
        "shipments",
        "amount",
        F.posexplode("months").alias("idle", "month"),
    ).select(
        customer_key,
        "month",
        F.when(is_active, F.col("shipments")).otherwise(0).alias("shipments"),
        coalesce_to_zero(F.when(is_active, F.col("amount"))).alias("amount"),
    )
    ytd_window = Window.partitionBy(customer_key, F.year("month")).orderBy("month")
    return gap_filled.withColumns(
        {
            "amount_change": (
                F.col("amount") - F.lag("amount").over(customer_window)
            ).cast(TOTAL_TYPE),
            "year_to_date": F.sum("amount").over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def invoice_settlement_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group invoices that are connected by shared receivables and must be reconciled together.

    Each receivable adds edges from its invoices to its lowest invoice id, not between every pair.
    """
    links = materialize(
        get_invoice_receivable_links(open_tables(spark, source)).distinct()
    )
    anchors = links.groupBy("finreceber_id").agg(F.min("fatura_id").alias("anchor"))
    edges = materialize(
        lookup(links, anchors, "finreceber_id", "inner")
        .groupBy("fatura_id", "anchor")
        .count()
    )
    components = connected_components(
        edges.select("fatura_id", "anchor").toDF("a", "b")
    )
    anchored_count = F.when(F.col("fatura_id") == F.col("anchor"), F.col("count"))
    invoices = (
        edges.groupBy("fatura_id")
        .agg(F.sum(anchored_count).alias("anchored"))
        .join(components.withColumnRenamed("node", "fatura_id"), "fatura_id", "left")
        .withColumn("group_id", F.coalesce("origin", "fatura_id"))
    )
    groups = invoices.groupBy("group_id").agg(
        F.count("*").alias("invoices"), F.sum("anchored").alias("receivables")
    )
    return lookup(invoices.select("fatura_id", "group_id"), groups, "group_id", "inner")


def invoice_report_gaps(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return shipments that are covered by an invoice in the report but not listed under it.

    These appear missing to a customer who reconciles an invoice against the report. ``reason`` is
    the filter that excluded the shipment, or ``later_invoice`` if it is listed under a higher
    invoice id (``shown_under``). ``covered`` and ``shown`` are shipment counts for the invoice.
    Each step, from the report to its invoices and back to their shipments, is filtered by the keys
    from the previous step.
    """
    tables = open_tables(spark, source)
    selected = select_shipments(tables, request.customer, request.period)
    report_invoices = materialize(
        get_latest_invoices(_filter_billing_by_receivables(tables, selected))
    )
    links = materialize(
        get_invoice_receivable_links(
            _filter_billing_by_invoices(tables, report_invoices)
        ).distinct()
    )

    shipments = filter_by_keys(
        tables.shipments, "finreceber_id", links, "finreceber_id"
    )
    classified = lookup(
        with_selection_verdict(shipments, tables, request),
        report_invoices,
        "finreceber_id",
    )
    is_selected = F.col("verdict") == "kept"
    classified = classified.select(
        "finreceber_id",
        "processo_id",
        F.when(is_selected, "later_invoice")
        .otherwise(F.col("verdict"))
        .alias("reason"),
        F.when(is_selected, F.col("fatura_id")).alias("shown_under"),
        "vr_receber",
    )
    covered = materialize(
        skew_join(links, classified, "finreceber_id").drop("finreceber_id")
    )
    is_shown = F.col("shown_under").eqNullSafe(F.col("fatura_id"))
    counts = covered.groupBy("fatura_id").agg(
        F.count("*").alias("covered"), F.count_if(is_shown).alias("shown")
    )
    return lookup(covered.filter(~is_shown), counts, "fatura_id", "inner")


def _filter_billing_by_receivables(tables: Tables, keys_df: DataFrame) -> Tables:
    """Filter instalments and invoice links to the ``finreceber_id`` values in ``keys_df``."""
    instalments = filter_by_keys(
        tables.read("finreceber_parcela"), "finreceber_id", keys_df, "finreceber_id"
    )
    instalments = materialize(instalments)
    links = filter_by_keys(
        tables.read("fatura_receber_parcela"),
        "finreceber_parcela_id",
        instalments,
        "id",
    )
    return tables.replacing(
        finreceber_parcela=instalments, fatura_receber_parcela=links
    )


def _filter_billing_by_invoices(tables: Tables, keys_df: DataFrame) -> Tables:
    """Filter invoice links and instalments to the ``fatura_id`` values in ``keys_df``."""
    links = filter_by_keys(
        tables.read("fatura_receber_parcela"), "faturareceber_id", keys_df, "fatura_id"
    )
    links = materialize(links)
    instalments = filter_by_keys(
        tables.read("finreceber_parcela"), "id", links, "finreceber_parcela_id"
    )
    return tables.replacing(
        finreceber_parcela=instalments, fatura_receber_parcela=links
    )
