"""Per-stage queries for reading and writing workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import AUDIT_REQUIRED_HEADER
from haulbook.plans import sheets
from haulbook.plans.folder_audit import FolderAudit
from haulbook.plans.report import (
    DEFAULT_REQUEST,
    COLUMN_TITLES,
    ReportRequest,
    run_report,
)
from haulbook.session import generate_work_path
from haulbook.sources.files import FILE_KEY, is_report_file, is_tracker_file
from haulbook.sources.tables import Source, open_tables
from haulbook.sources.volumes import read_volumes
from haulbook.sources.workbooks import cell, is_data_row, missing_columns


def workbook_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the report and tracker files, identified by file name without opening them."""
    file_kind = F.when(is_report_file(), "report").when(is_tracker_file(), "tracker")
    files = open_tables(spark, source).files.withColumn("kind", file_kind)
    return files.dropna(subset="kind").select(*FILE_KEY, "modificado_em", "kind")


def report_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-blank data cell of the report workbooks as text, with its column header."""
    rows = sheets.read_report_sheets(open_tables(spark, source).files).filter(
        is_data_row()
    )
    cells = rows.select("*", F.posexplode("cells").alias("position", "text"))
    title = F.get("header", F.col("position")).alias("title")
    return cells.dropna(subset="text").select(
        *FILE_KEY, "linha", "position", title, "text"
    )


def folder_tracker_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of each folder's valid tracker file; ``linha`` gives the sheet order."""
    return sheets.extract_tracker_rows(
        sheets.read_tracker_sheets(open_tables(spark, source).files)
    )


def header_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each readable report has the columns required by the audit."""
    headers = sheets.read_report_headers(open_tables(spark, source).files)
    return headers.filter(F.isnull("error")).select(
        *FILE_KEY,
        sheets.rejection_reason().isNull().alias("accepted"),
        missing_columns(AUDIT_REQUIRED_HEADER).alias("missing"),
    )


def reading_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data row count and any read error for each report file."""
    rows = sheets.read_report_sheets(open_tables(spark, source).files)
    return rows.groupBy(*FILE_KEY, "error").agg(
        F.count_if(is_data_row()).alias("row_count")
    )


def exported_report(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write the workbook for the requested period and read all of its cells back."""
    output_folder = generate_work_path(spark, "report")
    run_report(open_tables(spark, source), request, output_folder)
    cell_columns = [cell(title).alias(name) for name, title in COLUMN_TITLES.items()]
    return read_volumes(spark, output_folder).select(
        "workbook", "volume", "linha", *cell_columns
    )


def audited_workbooks(spark: SparkSession, source: Source) -> DataFrame:
    """Write the audited version of each report, then read it back and summarize it."""
    tables = open_tables(spark, source)
    audit = FolderAudit(spark, generate_work_path(spark, "folder-audit"), tables.rules)
    audit.run(tables.files)
    return audit.describe_outputs()
