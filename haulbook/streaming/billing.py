"""Streaming jobs for the billing report, daily billing metrics and charge totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_CODES, CHARGE_COLUMNS
from haulbook.functions.money import TOTAL_TYPE, total
from haulbook.functions.notes import has_date_marker, trip_number
from haulbook.operators.charges import charge_sums
from haulbook.plans import report
from haulbook.session import materialize
from haulbook.sources.stored import UpsertTable
from haulbook.sources.tables import Tables
from haulbook.streaming.job import IDS_PER_RANGE, StreamJob


class StreamingBillingReport(StreamJob):
    """Build a customer's billing report from a shipment stream (``processo``) and static tables.

    Each micro-batch uses the same transformations as the batch report. Rows are stored with their
    original types, so a row that reappears in a later micro-batch is deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Tables,
        request: report.ReportRequest,
    ):
        super().__init__(spark, root)
        self._tables, self._request = tables, request
        key_columns = report.SOURCE_COLUMNS
        partition_expr = F.unix_date("dt_processo")
        self._rows = UpsertTable(
            spark, f"{root}/rows", report.SOURCE_SCHEMA, key_columns, partition_expr
        )

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        tables = self._tables.replacing(processo=batch_df)
        request = self._request
        shipments_df = report.select_shipments(
            tables, request.customer, request.period, scratch_dir
        )
        rows_df = report.build_candidate_rows(tables, shipments_df, scratch_dir).select(
            *report.SOURCE_COLUMNS
        )
        self._rows.upsert(rows_df.distinct(), batch_id)

    def read(self) -> DataFrame:
        return report.format_report_rows(report.with_note_fields(self._rows.read()))


class DailyBilling(StreamJob):
    """Aggregate billing and note coverage by day and branch from a shipment stream (``processo``).

    The (day, branch) key has low cardinality, so the aggregates are kept in Spark's state store.
    Each micro-batch upserts the days it changed, however old they are.
    """

    output_mode = "update"
    _KEY = ("day", "filial_id")
    _SCHEMA = (
        f"day date, filial_id bigint, shipments bigint, amount {TOTAL_TYPE}, with_trip bigint,"
        " with_marker bigint"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._days = UpsertTable(
            spark, f"{root}/days", self._SCHEMA, self._KEY, F.year("day")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            Tables.of(processo=stream_df)
            .dated_billable.groupBy(*self._KEY)
            .agg(
                F.count("*").alias("shipments"),
                total("vr_receber").alias("amount"),
                F.count(trip_number("dc_observacao")).alias("with_trip"),
                F.count_if(has_date_marker("dc_observacao")).alias("with_marker"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        # Spark only commits state if the batch is evaluated, so materialize it even on a replay.
        self._days.upsert(materialize(batch_df, scratch_dir), batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


class ChargeTotals(StreamJob):
    """Aggregate totals per shipment from a stream of charge lines (``processo_comp_valor_c``).

    Totals are kept in Spark's state store, and each micro-batch upserts the shipments it changed.
    """

    output_mode = "update"
    _AMOUNTS = (*CHARGE_COLUMNS, "unreported")
    _SCHEMA = "processo_id bigint, lines bigint, " + ", ".join(
        f"{name} {TOTAL_TYPE}" for name in _AMOUNTS
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partition_expr = F.floor(F.col("processo_id") / IDS_PER_RANGE)
        self._totals = UpsertTable(
            spark, f"{root}/totals", self._SCHEMA, ["processo_id"], partition_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        charge_code = F.col("comp_valor_id")
        unreported = F.when(
            charge_code.isNull() | ~charge_code.isin(*CHARGE_CODES), F.col("vl_comp")
        )
        agg_exprs = (
            F.count("*").alias("lines"),
            *charge_sums(),
            total(unreported).alias("unreported"),
        )
        return (
            stream_df.dropna(subset="processo_id")
            .groupBy("processo_id")
            .agg(*agg_exprs)
        )

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        self._totals.upsert(materialize(batch_df, scratch_dir), batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()
