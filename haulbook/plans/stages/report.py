"""Per-stage queries for the report: filters, lookups, deduplication, sorting and summary counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import MONEY_COLUMNS
from haulbook.functions.dates import in_period
from haulbook.functions.money import format_money
from haulbook.operators.charges import pivot_charges
from haulbook.operators.rows import transform_existing_columns
from haulbook.plans import fleet, lookups, report
from haulbook.plans.report import DEFAULT_REQUEST, ReportRequest
from haulbook.session import materialize
from haulbook.sources.tables import Source, open_tables


def billable_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shipments with a billable status."""
    return open_tables(spark, source).billable.select("processo_id", "tp_situacao")


def shipments_in_period(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the shipments in the requested period, including the whole of its last day."""
    period_shipments = open_tables(spark, source).shipments.filter(
        in_period("day", request.period)
    )
    return period_shipments.select("processo_id", "dt_processo")


def requested_customers(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the customers whose trade name contains the requested text, ignoring case."""
    return lookups.get_customer_labels(open_tables(spark, source), request.customer)


def shipments_of_customers(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the shipments that match the customer filter, with the customer label."""
    tables = open_tables(spark, source)
    customer_shipments = lookups.filter_by_customer_name(
        tables.shipments, tables, request.customer
    )
    return customer_shipments.select("processo_id", "nm_cliente")


def shipments_with_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shipments whose branch and configuration both exist."""
    tables = open_tables(spark, source)
    valid_shipments = lookups.filter_valid_parents(tables.shipments, tables)
    return valid_shipments.select("processo_id", "filial_id", "config_id")


def shipment_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's legs. A shipment without legs gets one row with null leg columns."""
    legs = open_tables(spark, source).shipment_legs()
    return legs.select("processo_id", "equipamento_tracao", "vr_total", "day")


def leg_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Join each leg to the registered vehicles on an exact plate match."""
    legs = fleet.join_legs_to_vehicles(open_tables(spark, source))
    return legs.select("processo_id", "equipamento_tracao", "equipamento_id")


def leg_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Join each leg to the assignments of its vehicle that are effective on the shipment date."""
    return fleet.join_legs_to_assignments(open_tables(spark, source)).select(
        "processo_id",
        "day",
        "equipamento_id",
        "tipo_negocio_id",
        "dt_inicio",
        "dt_final",
    )


def legs_by_line_pair(spark: SparkSession, source: Source) -> DataFrame:
    """Count legs by the truck's business line and the shipment's business line."""
    legs = fleet.leg_business_lines(spark, source)
    return legs.groupBy("nm_negocio", "nm_local_op").agg(
        F.count("*").alias("row_count")
    )


def billable_charge_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the charge lines of billable shipments into six columns, before proration."""
    tables = open_tables(spark, source)
    return pivot_charges(tables.billable, tables.charges)


def shipment_waybills(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's waybill number and the tax ID of the issuing branch."""
    tables = open_tables(spark, source)
    enriched_shipments = lookups.with_waybill(tables.shipments, tables)
    return enriched_shipments.select("processo_id", "nr_cte", "nr_cnpj_filial")


def receivable_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest invoice ID for each receivable."""
    return lookups.get_latest_invoices(open_tables(spark, source))


def shipment_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice ID that the report shows for each shipment."""
    tables = open_tables(spark, source)
    return lookups.with_latest_invoice(tables.shipments, tables).select(
        "processo_id", "fatura_id"
    )


def unmerged_rows(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the report's sixteen source columns, before deduplication across shipments."""
    tables = open_tables(spark, source)
    selected_shipments = report.select_shipments(
        tables, request.customer, request.period
    )
    return report.build_candidate_rows(tables, selected_shipments).select(
        *report.SOURCE_COLUMNS
    )


def merged_rows(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the sixteen source columns after deduplication, before amounts are rounded."""
    tables = open_tables(spark, source)
    with report.report_tasks(tables.shipments):
        return materialize(unmerged_rows(spark, tables, request).distinct())


def shipments_with_note_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return all shipment columns plus the two fields extracted from the note."""
    return report.with_note_fields(open_tables(spark, source).read("processo"))


def legs_as_printed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legs with any of the report's money columns formatted as strings."""
    return transform_existing_columns(
        open_tables(spark, source).legs, MONEY_COLUMNS, format_money
    )


def sorted_rows(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the formatted report rows in workbook order, without writing a workbook."""
    tables = open_tables(spark, source)
    with report.report_tasks(tables.shipments):
        rows = materialize(
            report.report_rows(tables, request).select(*report.REPORT_COLUMNS)
        )
    return rows.orderBy(*report.report_sort_keys())


def rows_per_customer(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count the report rows for each requested customer."""
    rows = merged_rows(spark, source, request)
    return rows.groupBy("nm_cliente").agg(F.count("*").alias("row_count"))


def trip_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's shipments and how many of them have a trip."""
    return _coverage_by_customer(spark, source).drop("with_marker")


def marker_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's shipments and how many of them have a date marker in the note."""
    return _coverage_by_customer(spark, source).drop("with_trip")


def _coverage_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    shipments = shipments_with_note_fields(spark, source)
    return shipments.groupBy("pessoa_cliente_id").agg(*report.report_summary_counts())
