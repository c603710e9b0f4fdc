"""Streaming jobs that keep the workbook audit in sync with the billing folders and current rules.

These jobs consume a stream of files (``pasta_arquivo``). A null ``conteudo`` is a tombstone for a
deleted file, so a rename arrives as one delete and one insert.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.conventions import AUDIT_HEADER, AUDIT_REQUIRED_HEADER
from haulbook.operators.joins import lookup, anti_join
from haulbook.operators.reconcile import SystemNames
from haulbook.operators.rows import union_by_name
from haulbook.operators.rules import (
    RULE_USED_SCHEMA,
    classify,
    find_stale_classifications,
)
from haulbook.plans import sheets
from haulbook.plans.audit_record import AuditRecord, publish_record
from haulbook.plans.folder_audit import FolderAudit
from haulbook.session import materialize
from haulbook.sources.files import (
    FILE_KEY,
    is_report_file,
    is_tracker_file,
    get_latest_file_versions,
    select_tracker_names,
)
from haulbook.sources.storage import scratch_folder
from haulbook.sources.stored import UpsertTable
from haulbook.sources.tables import SCHEMAS
from haulbook.sources.watcher import FolderWatcher
from haulbook.sources.workbooks import is_data_row
from haulbook.streaming.job import StreamJob


class FolderJob(StreamJob):
    """Base class for audits that can watch file system folders and apply rule changes on start."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: DataFrame,
        system_names: SystemNames = SystemNames(),
    ):
        super().__init__(spark, root)
        self._rules, self._names = rules, system_names

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.follow_rules()
        return super().start(stream_df, trigger_interval)

    def watch(self, folder: str, files_per_batch: int | None = None) -> bool:
        """Process rule changes and file changes under ``folder``; return whether there were any.

        Safe to call repeatedly, and after any amount of downtime.
        """
        reclassified = self.follow_rules()
        watcher = FolderWatcher(self.spark, folder, f"{self.root}/watcher")
        watcher.poll()
        query = super().start(watcher.feed(files_per_batch))
        query.awaitTermination()
        return reclassified or any(
            progress.numInputRows for progress in query.recentProgress
        )

    def follow_rules(self) -> bool:
        """Reclassify results that are stale under this job's rules; return whether any were."""
        self._check_checkpoint()
        with scratch_folder(self.spark, "rules") as scratch_dir:
            return self._relabel(scratch_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_report_file() | is_tracker_file())

    def _table(self, name: str, schema: str, *key_columns: str) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.root}/{name}", schema, key_columns, F.hash("pasta")
        )

    @abstractmethod
    def _relabel(self, scratch_dir: str) -> bool:
        """Implement the reclassification step of :meth:`follow_rules`."""


class LiveFolderAudit(FolderJob):
    """Maintain a table of audit results for every row of every report.

    Each report is parsed once, and its rows are stored with the fields needed for classification
    and plate validation. When a folder's active tracker (the first by name) changes, only that
    folder's rows are revalidated. When a rule changes, only the affected rows are reclassified. A
    file in a later batch replaces its previous version. Rejected files go to ``quarantine``.
    """

    _SCHEMA = (
        "pasta string, nome string, linha bigint, "
        + "".join(
            f"{name} string, " for name in (*AUDIT_REQUIRED_HEADER, *AUDIT_HEADER)
        )
        + f"trip_key string, plate string, rule_used {RULE_USED_SCHEMA}"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: DataFrame,
        system_names: SystemNames = SystemNames(),
    ):
        super().__init__(spark, root, rules, system_names)
        self._trackers = self._table("trackers", SCHEMAS["pasta_arquivo"], *FILE_KEY)
        self._rows = self._table("rows", self._SCHEMA, *FILE_KEY, "linha")
        self.quarantine = self._table("quarantine", sheets.QUARANTINE_SCHEMA, *FILE_KEY)

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        batch_df = materialize(get_latest_file_versions(batch_df), scratch_dir)
        saved_files_df = batch_df.dropna(subset="conteudo")
        reports_df = batch_df.filter(is_report_file())
        trackers_df, affected_folders_df = self._update_trackers(
            batch_df, batch_id, scratch_dir
        )
        parsed_df = materialize(sheets.read_report_sheets(saved_files_df), scratch_dir)
        sheets.update_quarantine(
            self.quarantine, parsed_df, saved_files_df, reports_df, batch_id
        )

        valid_df = parsed_df.filter(is_data_row() & sheets.rejection_reason().isNull())
        classified_df = classify(
            sheets.with_audit_fields(valid_df), self._rules, trace=True
        )
        stale_df = anti_join(
            self._rows.rows_for(affected_folders_df, "pasta"), reports_df, *FILE_KEY
        )
        stale_df = stale_df.drop("validar_placa")
        unchecked_df = classified_df.select(*stale_df.columns).union(stale_df)
        checked_df = sheets.check_folder_plates(unchecked_df, trackers_df, self._names)
        self._rows.upsert(
            checked_df, batch_id, remove=self._rows.rows_for(reports_df, *FILE_KEY)
        )

    def read(self) -> DataFrame:
        return self._rows.read().select(*FILE_KEY, "linha", *AUDIT_HEADER)

    def _relabel(self, scratch_dir: str) -> bool:
        if not self._rows.exists():
            return False
        stale_df = materialize(
            find_stale_classifications(self._rows.read(), self._rules), scratch_dir
        )
        if stale_df.isEmpty():
            return False
        self._rows.upsert(classify(stale_df, self._rules, trace=True))
        return True

    def _update_trackers(
        self, batch_df: DataFrame, batch_id: int, scratch_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert the batch's tracker files.

        Return the tracker sheet rows for its folders, and the folders whose active tracker changed.
        """
        changes_df = batch_df.filter(is_tracker_file())
        self._trackers.upsert(
            changes_df.dropna(subset="conteudo"), batch_id, remove=changes_df
        )
        current_df = self._trackers.rows_for(batch_df, "pasta")
        active_names_df = select_tracker_names(current_df).withColumnRenamed(
            "nome", "first"
        )
        is_lower_priority = F.col("first") < F.col("nome")
        affected_folders_df = lookup(
            changes_df.select(*FILE_KEY),
            active_names_df,
            "pasta",
            "left_anti",
            where=is_lower_priority,
        )
        return (
            materialize(sheets.read_tracker_sheets(current_df), scratch_dir),
            affected_folders_df,
        )


class LiveWorkbooks(FolderJob):
    """Keep the audited workbooks up to date as files are updated, renamed and deleted.

    Updates and deletes may arrive out of order: the latest wins, and the optional ``precedence``
    column breaks timestamp ties. Each batch passes the latest file versions in its folders to
    :attr:`audit`, which reprocesses a report only if the report, its tracker or its rules changed.
    A rejected version is quarantined, with no fallback to an earlier version. Deleting a report
    also removes its output, summary and quarantine record.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: DataFrame,
        system_names: SystemNames = SystemNames(),
    ):
        super().__init__(spark, root, rules, system_names)
        schema = f"{SCHEMAS['pasta_arquivo']}, precedence bigint, poll bigint"
        self.saves = self._table("saves", schema, *FILE_KEY)
        self.audit = FolderAudit(spark, root, rules, system_names)

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        existing_df = self.saves.rows_for(batch_df, *FILE_KEY)
        self.saves.upsert(
            get_latest_file_versions(
                union_by_name(existing_df, batch_df), "precedence"
            ),
            batch_id,
        )
        self._audit_folders(batch_df, scratch_dir)

    def publish(self) -> AuditRecord:
        """Export the manifest of current workbooks, superseded workbooks and rejected files."""
        return publish_record(self.audit, self.saves.read().dropna(subset="conteudo"))

    def read(self) -> DataFrame:
        """Return each report's current version and outcome, with its published workbook's counts."""
        return self.describe("labelled", "plates_ok")

    def describe(self, *metrics: str) -> DataFrame:
        """Like :meth:`read`, with the given ``metrics`` from :meth:`FolderAudit.describe_outputs`."""
        reports_df = self.audit.finished.read()
        reports_df = reports_df.select(
            *FILE_KEY, "modificado_em", "outcome", "tracker_nome"
        )
        output_stats_df = self.audit.describe_outputs(metrics).drop("header")
        return lookup(reports_df, output_stats_df, FILE_KEY).fillna(0)

    def _relabel(self, scratch_dir: str) -> bool:
        if not self.audit.finished.exists():
            return False
        stale_df = materialize(self.audit.outdated(), scratch_dir)
        if stale_df.isEmpty():
            return False
        self._audit_folders(stale_df, scratch_dir)
        return True

    def _audit_folders(self, folders_df: DataFrame, scratch_dir: str) -> None:
        files_df = self.saves.rows_for(folders_df, "pasta").drop("precedence", "poll")
        files_df = materialize(files_df, scratch_dir)
        self.audit.withdraw(files_df.filter(F.isnull("conteudo")))
        for _ in self.audit.steps(
            files_df.dropna(subset="conteudo"), resume=True, scratch=scratch_dir
        ):
            pass
