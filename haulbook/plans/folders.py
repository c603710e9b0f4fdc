"""Discover and validate the files in the billing folders, and load them into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.conventions import MONEY_COLUMNS, REPORT_HEADER
from haulbook.functions.dates import parse_day_first, parse_report_day
from haulbook.functions.identifiers import whole_number
from haulbook.functions.money import MONEY_TYPE, parse_money
from haulbook.functions.text import as_column, regexp_extract_or_null
from haulbook.operators.intervals import merge_periods
from haulbook.operators.joins import lookup
from haulbook.operators.reconcile import with_tracker_keys
from haulbook.operators.rows import count_where
from haulbook.plans import sheets
from haulbook.plans.report import COLUMN_TITLES
from haulbook.session import materialize, generate_work_path, write_table
from haulbook.sources import workbooks
from haulbook.sources.files import (
    FILE_KEY,
    is_report_file,
    is_tracker_file,
    select_tracker_names,
)
from haulbook.sources.storage import scratch_folder
from haulbook.sources.tables import Source, open_tables
from haulbook.sources.workbooks import cell, is_data_row

# Captures the start and end dates in a report's file name, as entered by the user.
FILENAME_PERIOD_PATTERN = "_([0-9/-]+)_a_([0-9/-]+)"

# Cell parser for each column of the typed table. Unparseable values become null.
CELL_PARSERS = {
    "dt_processo": parse_report_day,
    "nr_cte": whole_number,
    "nm_cliente": as_column,
    "equipamento_tracao": as_column,
    **dict.fromkeys(MONEY_COLUMNS, parse_money),
    "fatura_id": whole_number,
    "nr_cnpj_filial": as_column,
    "dc_observacao": as_column,
    "viagem": whole_number,
}


def extract_cell_columns(report_sheets: DataFrame) -> DataFrame:
    """Return the data rows with one raw text column for each entry in :data:`CELL_PARSERS`."""
    text_columns = [cell(COLUMN_TITLES[name]).alias(name) for name in CELL_PARSERS]
    numeric_flags = [
        workbooks.is_number_cell(name).alias(f"{name}_is_number")
        for name in MONEY_COLUMNS
    ]
    return report_sheets.filter(is_data_row()).select(
        *FILE_KEY, "linha", *text_columns, *numeric_flags
    )


def typed_cell(name: str) -> Column:
    """Parse a column from :func:`extract_cell_columns`. Money cells may be text or numeric."""
    value = CELL_PARSERS[name](name)
    if name in MONEY_COLUMNS:
        value = F.when(
            F.col(f"{name}_is_number"), F.col(name).try_cast(MONEY_TYPE)
        ).otherwise(value)
    return value.alias(name)


def load_report_rows(files: DataFrame, output_root: str) -> DataFrame:
    """Write all report rows to the table ``rows`` and the unreadable files to ``quarantine``."""
    with scratch_folder(files.sparkSession, "sheets") as scratch_dir:
        report_sheets = materialize(sheets.read_report_sheets(files), scratch_dir)
        unreadable_files = sheets.get_rejected_files(report_sheets).filter(
            F.col("reason") == "unreadable"
        )
        write_table(
            sheets.with_file_content(unreadable_files, files),
            f"{output_root}/quarantine",
        )
        typed_rows = extract_cell_columns(report_sheets).select(
            *FILE_KEY, "linha", *map(typed_cell, CELL_PARSERS)
        )
        return write_table(typed_rows, f"{output_root}/rows")


def quarantine_reports(files: DataFrame, path: str) -> DataFrame:
    """Write the report files rejected by the audit to a new table, with content and reason."""
    rejected_files = sheets.get_rejected_files(sheets.read_report_headers(files))
    return write_table(sheets.with_file_content(rejected_files, files), path)


def load_trackers(files: DataFrame, path: str) -> DataFrame:
    """Write the first plate per folder and trip to a new table, and return per-tracker stats."""
    tracker_sheets = materialize(sheets.read_tracker_sheets(files))
    trip_plates = (
        with_tracker_keys(sheets.extract_tracker_rows(tracker_sheets))
        .filter(F.isnotnull("trip_key"))
        .groupBy("pasta", "trip_key")
        .agg(
            F.min_by("tracker_plate", "linha").alias("plate"),
            F.count("*").alias("row_count"),
        )
    )
    trip_counts = (
        write_table(trip_plates, path)
        .groupBy("pasta")
        .agg(
            F.sum("row_count").alias("keyed"),
            F.count("*").alias("trips"),
            *count_where(trips_without_plate=F.col("plate") == ""),
        )
    )
    row_counts = (
        sheets.extract_tracker_rows(tracker_sheets)
        .groupBy("pasta")
        .agg(F.count("*").alias("row_count"))
    )
    return (
        sheets.get_tracker_states(tracker_sheets, files)
        .join(row_counts, "pasta", "left")
        .join(trip_counts, "pasta", "left")
        .fillna(0)
        .withColumn("bad_ids", F.col("row_count") - F.col("keyed"))
        .select(
            *FILE_KEY, "state", "row_count", "bad_ids", "trips", "trips_without_plate"
        )
    )


def workbook_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each file by name (report, tracker, spare tracker or ignored) and add its size."""
    files = open_tables(spark, source).files
    file_sizes = files.select(
        *FILE_KEY, F.length("conteudo").cast("bigint").alias("size_bytes")
    )
    selected_trackers = select_tracker_names(files).withColumnRenamed(
        "nome", "tracker_nome"
    )
    role = (
        F.when(is_report_file(), "report")
        .when(F.col("nome") == F.col("tracker_nome"), "tracker")
        .when(is_tracker_file(), "spare_tracker")
        .otherwise("ignored")
    )
    return lookup(file_sizes, selected_trackers, "pasta").select(
        *FILE_KEY,
        role.alias("role"),
        "size_bytes",
        F.when(is_report_file(), F.col("tracker_nome")).alias("tracker_nome"),
    )


def workbook_rows_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load all report workbooks into one persisted, typed table, regardless of column order."""
    return load_report_rows(
        open_tables(spark, source).files, generate_work_path(spark, "report-rows")
    )


def workbook_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the report files that the audit cannot process and return the reason for each."""
    files = open_tables(spark, source).files
    return quarantine_reports(files, generate_work_path(spark, "quarantine")).drop(
        "conteudo"
    )


def tracker_snapshot_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load each folder's tracker export and report where plates cannot be validated."""
    return load_trackers(
        open_tables(spark, source).files, generate_work_path(spark, "folder-trips")
    )


def workbook_header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect schema drift from manual edits: list each header's missing and extra columns."""
    readable_sheets = sheets.read_report_sheets(
        open_tables(spark, source).files
    ).filter(F.isnull("error"))
    layout = F.array_join("header", "|").alias("layout")
    layouts = readable_sheets.groupBy(layout).agg(
        F.min(workbooks.header_names()).alias("header"),
        *count_where(files=~is_data_row(), row_count=is_data_row()),
    )
    return layouts.select(
        "layout",
        workbooks.missing_columns(REPORT_HEADER).alias("missing"),
        F.filter("header", lambda name: ~name.isin(*REPORT_HEADER)).alias("extra"),
        "files",
        "row_count",
    )


def workbook_period_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse and validate the date range in each report's file name."""
    reports = open_tables(spark, source).files.filter(is_report_file())
    start = F.col("period_start")
    end = F.col("period_end")
    verdict = (
        F.when(~F.col("nome").rlike(FILENAME_PERIOD_PATTERN), "no_period")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "reversed")
        .otherwise("ok")
    )
    return reports.select(
        *FILE_KEY,
        parse_day_first(
            regexp_extract_or_null("nome", FILENAME_PERIOD_PATTERN, 1)
        ).alias("period_start"),
        parse_day_first(
            regexp_extract_or_null("nome", FILENAME_PERIOD_PATTERN, 2)
        ).alias("period_end"),
    ).withColumn("verdict", verdict)


def folder_period_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges between a folder's first and last report that no valid file name covers.

    A gap indicates a missing, misplaced or misnamed export.
    """
    valid_periods = workbook_period_parse(spark, source).filter(
        F.col("verdict") == "ok"
    )
    merged_periods = merge_periods(
        valid_periods, ["pasta"], "period_start", "period_end"
    )
    next_start = F.lead("period_start").over(
        Window.partitionBy("pasta").orderBy("period_start")
    )
    gaps = merged_periods.select(
        "pasta",
        F.date_add("period_end", 1).alias("first_day"),
        F.date_sub(next_start, 1).alias("last_day"),
    )
    return gaps.dropna().withColumn("days", F.datediff("last_day", "first_day") + 1)


def workbook_cell_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find manually edited cells that fail to parse and become null in the typed table."""

    def build_parse_error(name: str) -> Column:
        error = F.struct(
            F.lit(COLUMN_TITLES[name]).alias("title"), F.col(name).alias("text")
        )
        return F.when(typed_cell(name).isNull(), error)

    raw_rows = extract_cell_columns(
        sheets.read_report_sheets(open_tables(spark, source).files)
    )
    parse_errors = F.inline(F.array(*map(build_parse_error, CELL_PARSERS)))
    return raw_rows.select(*FILE_KEY, "linha", parse_errors).dropna(subset="text")
