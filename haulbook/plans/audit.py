"""Audit of report rows directly from the source tables, without an intermediate file export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import AUDIT_HEADER
from haulbook.functions.identifiers import clean_plate
from haulbook.operators.reconcile import (
    NOT_CHECKED,
    SystemNames,
    check_plates,
    get_first_plate_per_trip,
    outcome_counts,
    plate_status_message,
)
from haulbook.operators.rules import classify
from haulbook.plans.report import (
    REPORT_COLUMNS,
    DEFAULT_REQUEST,
    ReportRequest,
    format_report_rows,
    report_tasks,
    select_shipments,
    build_typed_report,
)
from haulbook.session import generate_work_path, write_table
from haulbook.sources.tables import Source, Tables, open_tables

AUDITED_COLUMNS = (*REPORT_COLUMNS, *AUDIT_HEADER)


def with_plate_check(
    df: DataFrame,
    tracker_df: DataFrame | None,
    system_names: SystemNames = SystemNames(),
) -> DataFrame:
    """Add or replace the plate check's ``status`` and its message ``validar_placa``.

    If the tracker data or the plate column is missing, every row is marked as not checked.
    """
    if tracker_df is None or "equipamento_tracao" not in df.columns:
        null_plate = F.lit(None).cast("string")
        checked_df = df.withColumns(
            {"status": F.lit(NOT_CHECKED), "tracker_plate": null_plate}
        )
    else:
        keyed_df = df.withColumns(
            {
                "trip_key": F.col("viagem").cast("string"),
                "plate": clean_plate("equipamento_tracao"),
            }
        )
        checked_df = check_plates(
            keyed_df,
            get_first_plate_per_trip(tracker_df),
            spread_by="equipamento_tracao",
        )
    result_df = checked_df.withColumn(
        "validar_placa", plate_status_message(system_names)
    )
    return result_df.drop("trip_key", "plate", "tracker_plate")


def audit_rows(
    df: DataFrame,
    rules_df: DataFrame,
    tracker_df: DataFrame | None = None,
    system_names: SystemNames = SystemNames(),
) -> DataFrame:
    """Add the operation, billing label and plate check to report rows. This is idempotent."""
    return with_plate_check(classify(df, rules_df), tracker_df, system_names)


def summarize_audit(audited_df: DataFrame) -> DataFrame:
    """Return one row counting all rows, rows with a trip, and each of the five plate outcomes."""
    return audited_df.agg(
        F.count("*").alias("row_count"),
        F.count("viagem").alias("with_trip"),
        *outcome_counts(),
    )


def run_report_audit(
    tables: Tables,
    request: ReportRequest,
    rules_df: DataFrame,
    tracker_df: DataFrame | None,
    output_root: str,
    system_names: SystemNames = SystemNames(),
) -> tuple[DataFrame, DataFrame]:
    """Write the audited report as the new tables ``rows`` and ``summary``, and return both."""
    selection = select_shipments(tables, request.customer, request.period)
    with report_tasks(selection):
        audited_df = audit_rows(
            format_report_rows(build_typed_report(tables, selection)),
            rules_df,
            tracker_df,
            system_names,
        )
        rows_df = write_table(
            audited_df.select(*AUDITED_COLUMNS, "status"), f"{output_root}/rows"
        )
    return rows_df.drop("status"), write_table(
        summarize_audit(rows_df), f"{output_root}/summary"
    )


def report_to_audit(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write and return the billing report with operation, label and plate check, in one job."""
    tables = open_tables(spark, source)
    output_root = generate_work_path(spark, "audited-report")
    return run_report_audit(tables, request, tables.rules, tables.tracker, output_root)[
        0
    ]
