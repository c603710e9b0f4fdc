"""Audit transformations over the sheet rows of report and tracker workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.conventions import AUDIT_REQUIRED_HEADER, TRACKER_REQUIRED_HEADER
from haulbook.functions.identifiers import clean_plate, trip_key
from haulbook.operators.joins import lookup
from haulbook.operators.reconcile import (
    NOT_CHECKED,
    SystemNames,
    check_plates,
    get_first_plate_per_trip,
    outcome_counts,
    plate_status_message,
)
from haulbook.sources.files import FILE_KEY, is_report_file, select_tracker_files
from haulbook.sources.stored import UpsertTable
from haulbook.sources.workbooks import cell, is_data_row, missing_columns, read_sheets

QUARANTINE_SCHEMA = (
    "pasta string, nome string, reason string, missing array<string>, detail string,"
    " conteudo binary"
)


def read_report_sheets(files: DataFrame) -> DataFrame:
    """Read the sheet rows of all report files."""
    return read_sheets(files.filter(is_report_file()))


def read_report_headers(files: DataFrame) -> DataFrame:
    """Read only the header row of each report file. That row also carries any read error."""
    return read_sheets(files.filter(is_report_file()), headers_only=True)


def read_tracker_sheets(files: DataFrame) -> DataFrame:
    """Read the sheet rows of each folder's tracker file and add the file's load ``state``."""
    state = F.coalesce(_file_error_reason(TRACKER_REQUIRED_HEADER), F.lit("loaded"))
    return read_sheets(select_tracker_files(files)).withColumn("state", state)


def rejection_reason() -> Column:
    """Return why a row's file is rejected (``unreadable`` or ``missing_columns``), or null."""
    return _file_error_reason(AUDIT_REQUIRED_HEADER)


def get_rejected_files(sheets: DataFrame) -> DataFrame:
    """Return one row per rejected file: ``reason``, ``missing`` columns and a ``detail`` message."""
    missing_cols = missing_columns(AUDIT_REQUIRED_HEADER)
    detail = F.coalesce(
        F.concat(F.lit("Not a readable xlsx workbook. "), "error"),
        F.concat(
            F.lit("The header lacks "), F.array_join(missing_cols, ", "), F.lit(".")
        ),
    )
    return sheets.filter(~is_data_row() & rejection_reason().isNotNull()).select(
        *FILE_KEY,
        rejection_reason().alias("reason"),
        missing_cols.alias("missing"),
        detail.alias("detail"),
    )


def with_file_content(rejected_files: DataFrame, files: DataFrame) -> DataFrame:
    """Join rejected files to their original content (``conteudo``) so they can be quarantined."""
    return rejected_files.join(files.select(*FILE_KEY, "conteudo"), list(FILE_KEY))


def update_quarantine(
    quarantine: UpsertTable,
    sheets: DataFrame,
    files: DataFrame,
    changed_files: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Remove ``changed_files`` from the quarantine and upsert the rejected files in ``sheets``."""
    stale_rows = quarantine.rows_for(changed_files, *FILE_KEY)
    quarantine.upsert(
        with_file_content(get_rejected_files(sheets), files),
        batch_id,
        remove=stale_rows,
    )


def get_tracker_states(tracker_sheets: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the tracker file's ``nome`` and ``state`` for each ``pasta`` in ``folders``."""
    tracker_files = tracker_sheets.filter(~is_data_row()).select(*FILE_KEY, "state")
    states = folders.select("pasta").distinct().join(tracker_files, "pasta", "left")
    return states.fillna({"state": "absent"})


def extract_tracker_rows(tracker_sheets: DataFrame) -> DataFrame:
    """Extract the data rows of successfully loaded tracker files, in the tracker export schema."""
    trip_id, plate = map(cell, TRACKER_REQUIRED_HEADER)
    loaded_rows = tracker_sheets.filter(is_data_row() & (F.col("state") == "loaded"))
    return loaded_rows.select(
        "pasta", "linha", trip_id.alias("id"), plate.alias("placa")
    )


def with_audit_fields(sheets: DataFrame) -> DataFrame:
    """Extract the audit's input cells as columns. ``plate`` is null if there is none to check."""
    has_plate = is_data_row() & F.array_contains("header", "equipamento_tracao")
    return sheets.withColumns(
        {
            **{name: cell(name) for name in AUDIT_REQUIRED_HEADER},
            "trip_key": F.when(is_data_row(), trip_key(cell("Viagem"))),
            "plate": F.when(has_plate, clean_plate(cell("equipamento_tracao"))),
        }
    )


def check_folder_plates(
    rows: DataFrame,
    tracker_sheets: DataFrame,
    system_names: SystemNames = SystemNames(),
) -> DataFrame:
    """Add ``status`` and ``validar_placa`` by checking each row against its folder's tracker."""
    loaded_trackers = tracker_sheets.filter(
        ~is_data_row() & (F.col("state") == "loaded")
    )
    tracker_plates = get_first_plate_per_trip(
        extract_tracker_rows(tracker_sheets), ["pasta"]
    )
    checked_rows = check_plates(rows, tracker_plates, ["pasta"], spread_by="nome")
    can_check = F.col("plate").isNotNull() & F.col("state").isNotNull()
    return (
        lookup(checked_rows, loaded_trackers.select("pasta", "state"), "pasta")
        .withColumn("status", F.when(can_check, F.col("status")).otherwise(NOT_CHECKED))
        .withColumn("validar_placa", plate_status_message(system_names))
        .drop("state", "tracker_plate")
    )


def file_counts() -> list[Column]:
    """Return aggregates that count a file's data rows, rows with a trip and the five outcomes."""
    return [
        F.count_if(is_data_row()).alias("row_count"),
        F.count("trip_key").alias("with_trip"),
        *outcome_counts(),
    ]


def _file_error_reason(required_columns: tuple[str, ...]) -> Column:
    has_missing_columns = F.size(missing_columns(required_columns)) > 0
    return F.when(F.isnotnull("error"), "unreadable").when(
        has_missing_columns, "missing_columns"
    )
