"""Change detection for workbooks, including the empty, modified and deleted files Spark streams skip."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.joins import semi_join
from haulbook.operators.rows import union_by_name
from haulbook.session import materialize, estimate_task_count
from haulbook.sources.files import (
    FILE_KEY,
    is_report_file,
    is_tracker_file,
    with_contents,
)
from haulbook.sources.storage import (
    HadoopFolder,
    scratch_folder,
    resolve_task_file_system,
)
from haulbook.sources.stored import UpsertTable

_LISTING_SCHEMA = (
    "path string, pasta string, nome string, modificado_em timestamp_ntz, size bigint"
)
_CHANGE_EVENT_SCHEMA = f"{_LISTING_SCHEMA}, conteudo binary, poll bigint"
_ENTRY_DDL = (
    "path string, pasta string, nome string, modificado_em timestamp, size bigint,"
    " is_folder boolean"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("path", "pasta", "nome"), pa.string())
    | {
        "modificado_em": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


class FolderWatcher:
    """Emits change events for report and tracker files at any depth under ``root``.

    Each poll diffs the current listing against the previous one. A file that is new or has a
    different modification time or size is emitted with its content. A file that was deleted, alone
    or with its folder, is emitted as a tombstone with null content. The events and the last listing
    are persisted under ``state``, so the next poll picks up changes made while the watcher was down.

    A missing ``root`` raises an error, so that an unmounted drive is not treated as a mass deletion.
    """

    def __init__(self, spark: SparkSession, root: str, state: str):
        self._spark = spark
        self._root = HadoopFolder(spark, root).uri
        self._inbox = f"{state}/inbox"
        self._seen = UpsertTable(
            spark, f"{state}/seen", _LISTING_SCHEMA, FILE_KEY, F.hash("pasta")
        )

    def poll(self) -> None:
        """Emit all changes since the last poll. Files are listed and read on the executors."""
        HadoopFolder(self._spark, self._inbox).create()
        poll_id = self._note_deliveries()
        with scratch_folder(self._spark, "listing") as scratch_dir:
            listing_df = self._listing(scratch_dir).filter(
                is_report_file() | is_tracker_file()
            )
            changes_df = materialize(
                _diff_listings(self._seen.read(), listing_df), scratch_dir
            )
            if not changes_df.isEmpty():
                upserts_df = with_contents(
                    changes_df.dropna(subset="size"), self._root, skip_missing=True
                )
                events_df = union_by_name(
                    upserts_df, changes_df.filter(F.isnull("size"))
                )
                output_df = events_df.withColumn("poll", F.lit(poll_id).cast("bigint"))
                output_df.write.parquet(self._delivery(poll_id))
        self._note_deliveries()

    def feed(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return the change events as a stream of file records, each with its ``poll`` number."""
        reader = self._spark.readStream.schema(_CHANGE_EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self._inbox).drop("path", "size")

    def _note_deliveries(self) -> int:
        """Apply pending change events to the stored listing, and return the next poll number.

        The listing is derived from the events themselves, so a crash cannot leave them inconsistent.
        """
        poll_id = self._seen.last_batch() + 1
        while HadoopFolder(self._spark, self._delivery(poll_id)).exists():
            events_df = self._spark.read.schema(_LISTING_SCHEMA).parquet(
                self._delivery(poll_id)
            )
            self._seen.upsert(
                events_df.dropna(subset="size"), poll_id, remove=events_df
            )
            poll_id += 1
        return poll_id

    def _delivery(self, poll_id: int) -> str:
        return f"{self._inbox}/{poll_id:010d}"

    def _listing(self, scratch_dir: str) -> DataFrame:
        """List all files breadth-first, so that the folders at each depth are listed in parallel."""
        root_uri = self._root

        def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root_path = resolve_task_file_system(root_uri)
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                folder = f"{root_path}/{path}".rstrip("/")
                entries = filesystem.get_file_info(
                    fs.FileSelector(folder, allow_not_found=bool(path))
                )
                if entries:
                    records = [
                        _to_listing_record(entry, root_path) for entry in entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, _ENTRY_ARROW_SCHEMA)

        level_dfs = []
        folders_df = self._spark.range(1).select(F.lit("").alias("path"))
        while not folders_df.isEmpty():
            repartitioned_df = folders_df.select("path").repartition(
                estimate_task_count(folders_df), "path"
            )
            level_dfs.append(
                materialize(
                    repartitioned_df.mapInArrow(list_folders, _ENTRY_DDL), scratch_dir
                )
            )
            folders_df = level_dfs[-1].filter("is_folder")
        files_df = union_by_name(*level_dfs).filter("NOT is_folder").drop("is_folder")
        return files_df.withColumn(
            "modificado_em", F.col("modificado_em").cast("timestamp_ntz")
        )


def _diff_listings(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the current state of files that differ between listings; deleted files have null size.

    An apparently unchanged file is included if its modification time and size match those of a
    file deleted from the same folder, because that file may have been renamed over it.
    """
    join_keys = ["path", *FILE_KEY]
    fingerprint = F.struct("modificado_em", "size")
    joined_df = current_df.join(
        previous_df.select(*join_keys, fingerprint.alias("before")), join_keys, "full"
    )
    is_unchanged = F.col("before").eqNullSafe(fingerprint)
    deleted_df = joined_df.filter(F.isnull("size")).select("pasta", "before").distinct()
    rename_candidates_df = semi_join(
        joined_df.filter(is_unchanged), deleted_df, "pasta", "before"
    )
    return joined_df.filter(~is_unchanged).union(rename_candidates_df).drop("before")


def _to_listing_record(entry: fs.FileInfo, root_path: str) -> dict:
    return {
        "path": entry.path.removeprefix(root_path).lstrip("/"),
        "pasta": "/" + entry.path.rpartition("/")[0].lstrip("/"),
        "nome": entry.base_name,
        "modificado_em": entry.mtime,
        "size": entry.size,
        "is_folder": entry.type == fs.FileType.Directory,
    }
