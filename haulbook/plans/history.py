"""Build a deduplicated history of billed waybills from overlapping and re-exported workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.dates import to_epoch_seconds
from haulbook.functions.identifiers import whole_number
from haulbook.operators.joins import lookup
from haulbook.session import materialize
from haulbook.sources.files import FILE_KEY, is_report_file, get_latest_file_versions
from haulbook.sources.storage import scratch_folder
from haulbook.sources.stored import UpsertTable
from haulbook.sources.workbooks import cell, is_data_row, read_sheets

WAYBILL_KEY = ("nr_cnpj_filial", "nr_cte")
EXPORT_KEY = ("pasta", "nome", "modificado_em")

# Waybill numbers are sequential, so one batch touches only a few ranges of this size.
_WAYBILLS_PER_RANGE = 100_000

_EXPORT_SCHEMA = "pasta string, nome string, modificado_em timestamp_ntz"
_ROW_SCHEMA = (
    f"{_EXPORT_SCHEMA}, nr_cnpj_filial string, nr_cte bigint, linha bigint,"
    " equipamento_tracao string, fatura_id bigint"
)


class WaybillHistory:
    """A persisted table that keeps each waybill's rows from the latest file containing it.

    A file is identified by folder and name, and only its latest version is used. Files may arrive
    out of order and more than once. Ties between files are broken by folder and name, ascending.
    ``without_waybill`` stores the rows with a null branch or waybill number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        waybill_range = F.floor(F.col("nr_cte") / _WAYBILLS_PER_RANGE)
        file_hash = F.hash(*FILE_KEY)

        def open_table(
            name: str, schema: str, cluster_by: Column, *key_columns: str
        ) -> UpsertTable:
            return UpsertTable(spark, f"{root}/{name}", schema, key_columns, cluster_by)

        file_waybill_schema = (
            "pasta string, nome string, nr_cnpj_filial string, nr_cte bigint"
        )
        self._merged = open_table("merged_files", _EXPORT_SCHEMA, file_hash, *FILE_KEY)
        # Index of every waybill seen in any version of a file, since a newer version may drop some.
        self._claims = open_table(
            "claims", file_waybill_schema, file_hash, *FILE_KEY, *WAYBILL_KEY
        )
        self._held = open_table(
            "held", _ROW_SCHEMA, waybill_range, *WAYBILL_KEY, *FILE_KEY, "linha"
        )
        self._rows = open_table(
            "rows",
            f"{_ROW_SCHEMA}, versions bigint",
            waybill_range,
            *WAYBILL_KEY,
            "linha",
        )
        self.without_waybill = open_table(
            "without_waybill", _ROW_SCHEMA, file_hash, *FILE_KEY, "linha"
        )

    def merge(self, files: DataFrame) -> None:
        """Incrementally merge a batch of files into the history.

        Only waybills that appear, or previously appeared, in new or updated files are rewritten.
        Files are marked as merged last and all earlier writes are idempotent, so an interrupted
        batch can safely be retried.
        """
        reports = files.filter(is_report_file())
        merged_files = self._merged.rows_for(reports, *FILE_KEY).toDF(
            *FILE_KEY, "merged"
        )
        is_already_merged = F.col("merged") >= F.col("modificado_em")
        with scratch_folder(self._spark, "delivery") as scratch_dir:
            unmerged_versions = lookup(
                reports, merged_files, FILE_KEY, "left_anti", where=is_already_merged
            )
            changed_files = materialize(
                get_latest_file_versions(unmerged_versions), scratch_dir
            )
            if changed_files.isEmpty():
                return
            new_rows = materialize(_read_waybill_rows(changed_files), scratch_dir)
            has_waybill = F.isnotnull("nr_cnpj_filial") & F.isnotnull("nr_cte")
            stale_null_key_rows = self.without_waybill.rows_for(
                changed_files, *FILE_KEY
            )
            self.without_waybill.upsert(
                new_rows.filter(~has_waybill), remove=stale_null_key_rows
            )

            new_rows = new_rows.filter(has_waybill)
            self._claims.upsert(new_rows.select(*FILE_KEY, *WAYBILL_KEY).distinct())
            affected_keys = materialize(
                self._claims.rows_for(changed_files, *FILE_KEY), scratch_dir
            )
            self._held.upsert(
                new_rows,
                remove=self._held.rows_for(affected_keys, *WAYBILL_KEY, *FILE_KEY),
            )
            candidate_rows = self._held.rows_for(affected_keys, *WAYBILL_KEY)
            latest_exports = _get_latest_export_per_waybill(
                candidate_rows.select(*WAYBILL_KEY, *EXPORT_KEY).distinct()
            )
            latest_rows = lookup(
                candidate_rows, latest_exports, [*WAYBILL_KEY, *EXPORT_KEY], "inner"
            )
            self._rows.upsert(
                latest_rows, remove=self._rows.rows_for(affected_keys, *WAYBILL_KEY)
            )
            self._merged.upsert(changed_files)

    def read(self) -> DataFrame:
        """Return the history, where ``versions`` is the number of files containing the waybill."""
        return self._rows.read().select(
            "pasta",
            "nome",
            "linha",
            *WAYBILL_KEY,
            "equipamento_tracao",
            "fatura_id",
            "versions",
        )


def _read_waybill_rows(reports: DataFrame) -> DataFrame:
    return (
        read_sheets(reports)
        .filter(is_data_row())
        .select(
            *EXPORT_KEY,
            "linha",
            *[
                cell(name).alias(name)
                for name in ("nr_cnpj_filial", "equipamento_tracao")
            ],
            *[whole_number(cell(name)).alias(name) for name in ("nr_cte", "fatura_id")],
        )
    )


def _get_latest_export_per_waybill(waybill_exports: DataFrame) -> DataFrame:
    sort_key = F.struct((-to_epoch_seconds("modificado_em")).alias("age"), *EXPORT_KEY)
    return (
        waybill_exports.groupBy(*WAYBILL_KEY)
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("versions"))
        .select(*WAYBILL_KEY, *[f"winner.{name}" for name in EXPORT_KEY], "versions")
    )
