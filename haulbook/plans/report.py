"""Billing report: a customer's shipments for a period, with charges prorated across road legs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import (
    CHARGE_COLUMNS,
    EXPORT_FILE_PREFIX,
    MONEY_COLUMNS,
    REPORT_HEADER,
)
from haulbook.functions.dates import (
    format_day_first,
    in_period,
    parse_report_day,
    quarter_label,
)
from haulbook.functions.identifiers import whole_number
from haulbook.functions.money import MONEY_TYPE, SHARE_TYPE, format_money, prorate
from haulbook.functions.notes import has_date_marker, service_day, trip_number
from haulbook.operators.charges import to_charge_items
from haulbook.operators.combinations import combinations
from haulbook.operators.joins import (
    join_effective_periods,
    lookup,
    limit_auto_broadcast,
)
from haulbook.operators.rows import count_where, transform_existing_columns
from haulbook.period import Period
from haulbook.plans import lookups
from haulbook.session import materialize, small_tasks, generate_work_path
from haulbook.sources.exports import current_exports
from haulbook.sources.tables import Source, Tables, open_tables
from haulbook.sources.volumes import ROWS_PER_VOLUME, read_volumes, write_volumes
from haulbook.sources.workbooks import cell

log = logging.getLogger(__name__)

# Maps report columns to their workbook headers. The last two are extracted from the note.
COLUMN_TITLES = {title.lower(): title for title in REPORT_HEADER}
REPORT_COLUMNS = tuple(COLUMN_TITLES)
SOURCE_COLUMNS = REPORT_COLUMNS[:-2]

# Schema of the source columns before dates and amounts are formatted as strings.
SOURCE_SCHEMA = (
    "dt_processo date, nr_cte bigint, nm_negocio string, nm_local_op string, nm_cliente string,"
    f" equipamento_tracao string, vr_total {MONEY_TYPE}, "
    + "".join(f"{name} {SHARE_TYPE}, " for name in CHARGE_COLUMNS)
    + "fatura_id bigint, nr_cnpj_filial string, dc_observacao string"
)


@dataclass(frozen=True)
class ReportRequest:
    """Report filters: a substring of the customer's trade name and a period."""

    customer: str
    period: Period

    @classmethod
    def parse(cls, customer: str, start: str, end: str) -> ReportRequest:
        """Build a request from day-first dates. Raises ``ValueError`` for an invalid date."""
        return cls(customer, Period.parse(start, end))


# Used when the caller does not provide a request.
DEFAULT_REQUEST = ReportRequest.parse("quinzaro", "01/02/2024", "30/11/2025")


class ReportRun(NamedTuple):
    """Result of a report job: rows (with ``volume`` and ``linha``), counts and workbook paths."""

    rows: DataFrame
    counts: dict[str, int]
    paths: list[str]


def select_shipments(
    tables: Tables,
    customer: str | None,
    period: Period | None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return the dated, billable shipments to report, with ``nm_cliente``.

    Passing None for ``customer`` or ``period`` disables that filter. The result is materialized
    because it is reused to prune legs and charges before any other processing.
    """
    shipments = tables.dated_billable
    if period:
        shipments = shipments.filter(in_period("day", period))
    if customer is None:
        shipments = lookups.with_customer_label(shipments, tables)
    else:
        shipments = lookups.filter_by_customer_name(
            shipments, tables, customer, scratch_dir
        )
    return materialize(lookups.filter_valid_parents(shipments, tables), scratch_dir)


@contextmanager
def report_tasks(shipments: DataFrame) -> Iterator[None]:
    """Scale the task count with the stored size of ``shipments`` to keep task size bounded.

    Deduplication puts nearly every report row in its own group, so each task holds all of its rows
    in memory alongside the sort buffers and broadcast tables of the upstream joins.
    """
    with small_tasks(shipments), limit_auto_broadcast(shipments.sparkSession):
        yield


def build_candidate_rows(
    tables: Tables, selected_shipments: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Build the report's typed source columns for the selected shipments, before deduplication.

    Returns one row per distinct shipment leg, business line of the leg's truck on that day, and
    distinct combination of the shipment's charges. ``zero_divisor`` flags rows whose charges could
    not be prorated because the receivable is zero; their prorated amounts are 0.
    """
    tables = lookups.prune_tables_to_shipments(tables, selected_shipments, scratch_dir)
    shipments = lookups.with_business_line_name(
        selected_shipments, tables, "nm_local_op"
    )
    shipments = lookups.with_latest_invoice(
        lookups.with_waybill(shipments, tables), tables
    )
    business_line_periods = lookups.get_plate_business_line_periods(tables)
    # Every row matches a shipment. The outer join prevents Spark from broadcasting the exploded side.
    rows = lookup(
        _join_legs_to_charges(tables, selected_shipments), shipments, "processo_id"
    )
    rows = join_effective_periods(
        rows, business_line_periods, "equipamento_tracao", spread_by="processo_id"
    )

    has_charge = F.coalesce(*CHARGE_COLUMNS).isNotNull()
    zero_divisor = (F.col("vr_receber") == 0) & (F.col("vr_total") != 0) & has_charge
    derived_columns = {
        name: prorate(name, "vr_total", "vr_receber") for name in CHARGE_COLUMNS
    }
    derived_columns |= {"dt_processo": F.col("day"), "zero_divisor": zero_divisor}
    return rows.withColumns(derived_columns).select(
        "processo_id", *SOURCE_COLUMNS, "zero_divisor"
    )


def _join_legs_to_charges(tables: Tables, selected_shipments: DataFrame) -> DataFrame:
    """Cross each shipment's distinct legs with the distinct combinations of its six charges."""
    legs = tables.legs.withColumnRenamed("vr_total", "amount")
    legs = legs.withColumn("axis", F.lit(len(CHARGE_COLUMNS)))
    items = (
        to_charge_items(tables.charges)
        .unionByName(legs, allowMissingColumns=True)
        .distinct()
    )
    return combinations(
        selected_shipments, items, "processo_id", [*CHARGE_COLUMNS, "leg"]
    ).selectExpr(
        "processo_id",
        "leg.equipamento_tracao",
        "leg.amount AS vr_total",
        *[f"{name}.amount AS {name}" for name in CHARGE_COLUMNS],
    )


def build_typed_report(tables: Tables, selected_shipments: DataFrame) -> DataFrame:
    """Build the report rows with date and decimal types, plus the ``zero_divisor`` flag.

    Deduplication runs before formatting, so two identical legs of a shipment become one row,
    while rows that only match after their amounts are rounded remain separate.
    """
    return deduplicate_report_rows(build_candidate_rows(tables, selected_shipments))


def deduplicate_report_rows(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate candidate rows within each ``group_cols`` group and add the note fields."""
    grouped = candidates.groupBy(*group_cols, *SOURCE_COLUMNS)
    return grouped.agg(F.max("zero_divisor").alias("zero_divisor")).transform(
        with_note_fields
    )


def with_note_fields(rows: DataFrame) -> DataFrame:
    """Add or replace ``viagem`` and ``data_processo``, which are extracted from the note."""
    return rows.withColumns(
        {
            "viagem": trip_number("dc_observacao"),
            "data_processo": service_day("dc_observacao", "dt_processo"),
        }
    )


def format_report_rows(rows: DataFrame) -> DataFrame:
    """Format the date and money columns of typed report rows as display strings."""
    with_formatted_date = rows.withColumn(
        "dt_processo", format_day_first("dt_processo")
    )
    return transform_existing_columns(with_formatted_date, MONEY_COLUMNS, format_money)


def report_rows(tables: Tables, request: ReportRequest) -> DataFrame:
    """Return the formatted rows of the requested report, unsorted."""
    return format_report_rows(
        build_typed_report(
            tables, select_shipments(tables, request.customer, request.period)
        )
    )


def report_sort_keys(chronological: bool = False) -> list[Column]:
    """Return the sort keys for formatted rows: date, then waybill number, nulls last.

    By default the date sorts as a string, matching the billing team's order, so ``01-02-2025``
    precedes ``15-01-2025``.
    """
    date_key = (
        parse_report_day("dt_processo") if chronological else F.col("dt_processo")
    )
    return [date_key.asc_nulls_last(), F.col("nr_cte").asc_nulls_last()]


def report_summary_counts() -> list[Column]:
    """Return aggregates that count all rows, rows with a trip and rows with a date marker."""
    return [
        F.count("*").alias("row_count"),
        F.count("viagem").alias("with_trip"),
        *count_where(with_marker=has_date_marker("dc_observacao")),
    ]


def run_report(
    tables: Tables,
    request: ReportRequest,
    output_folder: str,
    *,
    chronological: bool = False,
    strict: bool = False,
    rows_per_volume: int = ROWS_PER_VOLUME,
) -> ReportRun:
    """Write the sorted report to a workbook named after its period and count the rows written.

    A charge cannot be prorated when the receivable is zero. Such rows show 0 and are counted as
    ``zero_divisors``. If ``strict`` is set, the job instead fails before anything is written.
    """
    workbook_name = EXPORT_FILE_PREFIX + request.period.label
    selected_shipments = select_shipments(tables, request.customer, request.period)
    with report_tasks(selected_shipments):
        rows = format_report_rows(build_typed_report(tables, selected_shipments))
        if strict:
            zero_divisor_error = F.raise_error(
                "a shipment with charges has a receivable of zero"
            )
            rows = rows.filter(
                F.when(F.col("zero_divisor"), zero_divisor_error).otherwise(True)
            )
        written_rows = write_volumes(
            rows.withColumn("workbook", F.lit(workbook_name)),
            output_folder,
            COLUMN_TITLES,
            report_sort_keys(chronological),
            [workbook_name],
            even_if_empty=True,
            rows_per_volume=rows_per_volume,
        )
    zero_divisor_aggs = count_where(zero_divisors=F.col("zero_divisor"))
    counts = (
        written_rows.agg(*report_summary_counts(), *zero_divisor_aggs).first().asDict()
    )
    log.info("wrote %s to %s: %s", workbook_name, output_folder, counts)
    paths = current_exports(rows.sparkSession, output_folder)[workbook_name]
    output_rows = written_rows.select(*REPORT_COLUMNS, "volume", "linha")
    return ReportRun(output_rows, counts, [f"{output_folder}/{path}" for path in paths])


def export_quarters(
    tables: Tables,
    request: ReportRequest,
    output_folder: str,
    rows_per_volume: int = ROWS_PER_VOLUME,
) -> None:
    """Write the report as one sorted workbook per non-empty calendar quarter."""
    selected_shipments = select_shipments(tables, request.customer, request.period)
    workbook_name = F.concat(F.lit(EXPORT_FILE_PREFIX), quarter_label("dt_processo"))
    with report_tasks(selected_shipments):
        write_volumes(
            format_report_rows(
                build_typed_report(tables, selected_shipments).withColumn(
                    "workbook", workbook_name
                )
            ),
            output_folder,
            COLUMN_TITLES,
            report_sort_keys(),
            [
                EXPORT_FILE_PREFIX + quarter.label
                for quarter in request.period.quarters()
            ],
            rows_per_volume=rows_per_volume,
        )


def billing_report(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write the report to a new working folder and return its rows."""
    result = run_report(
        open_tables(spark, source), request, generate_work_path(spark, "report")
    )
    return result.rows.select(*REPORT_COLUMNS)


def report_run_counts(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Write the report and count all rows, rows with a trip and rows with a date marker."""
    return billing_report(spark, source, request).agg(*report_summary_counts())


def report_workbook_export(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Export the report by quarter and read back the date and waybill number of each sheet row."""
    output_folder = generate_work_path(spark, "quarters")
    export_quarters(open_tables(spark, source), request, output_folder)
    return read_volumes(spark, output_folder).select(
        F.substr("workbook", F.lit(len(EXPORT_FILE_PREFIX) + 1)).alias("period"),
        "volume",
        "linha",
        cell("dt_processo").alias("dt_processo"),
        whole_number(cell("nr_cte")).alias("nr_cte"),
    )
