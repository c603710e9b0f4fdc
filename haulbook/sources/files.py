"""Read the billing desk's folders and classify their files by name.

A file record has the columns ``pasta`` (folder), ``nome`` (name), ``modificado_em`` (modification
time) and ``conteudo`` (bytes), whether it comes from a file system or from an archive table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.conventions import (
    REPORT_FILE_PREFIX,
    TRACKER_FILE_PREFIX,
    WORKBOOK_SUFFIXES,
)
from haulbook.operators.joins import semi_join
from haulbook.session import estimate_task_count
from haulbook.sources.storage import HadoopFolder, resolve_task_file_system

FILE_KEY = ("pasta", "nome")

_WORKBOOK_GLOB = "*{" + ",".join(WORKBOOK_SUFFIXES) + "}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Special characters in paths. The escape character must come first to avoid double encoding.
_PATH_ESCAPE_CHARS = "%:\\"


def is_report_file() -> Column:
    """Return whether the file name matches a report workbook."""
    return F.col("nome").startswith(REPORT_FILE_PREFIX) & _is_workbook()


def is_tracker_file() -> Column:
    """Return whether the file name matches a trip tracker export."""
    return F.col("nome").startswith(TRACKER_FILE_PREFIX) & _is_workbook()


def select_tracker_names(files_df: DataFrame) -> DataFrame:
    """Return the first tracker file name, in code point order, for each folder that has one."""
    return (
        files_df.filter(is_tracker_file())
        .groupBy("pasta")
        .agg(F.min("nome").alias("nome"))
    )


def select_tracker_files(files_df: DataFrame) -> DataFrame:
    """Return the file records selected by :func:`select_tracker_names`."""
    return semi_join(
        files_df.filter(is_tracker_file()), select_tracker_names(files_df), *FILE_KEY
    )


def read_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the workbooks directly inside ``folders``; ``pasta`` is the folder's absolute path.

    Spark's file source skips empty files, but the audit must report them, so they are listed
    separately on the executors.
    """
    folders_by_uri = {
        folder.uri: folder for folder in (HadoopFolder(spark, path) for path in folders)
    }
    patterns = [
        glob
        for folder in folders_by_uri.values()
        for glob in folder.globs(_WORKBOOK_GLOB)
    ]
    non_empty_files_df = spark.read.format("binaryFile").load(patterns)
    folders_df = spark.createDataFrame(pa.table({"folder": list(folders_by_uri)}))
    empty_files_df = folders_df.mapInArrow(_list_empty_workbooks, _BINARY_FILE_SCHEMA)
    return _to_file_records(
        non_empty_files_df.filter(_folder_uri().isin(*folders_by_uri)).unionByName(
            empty_files_df
        )
    )


def resolve_folder_paths(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the ``pasta`` value that :func:`read_folders` would assign to each folder's files."""
    uris_df = spark.createDataFrame(
        pa.table({"uri": [HadoopFolder(spark, path).uri for path in folders]})
    )
    return uris_df.select(_absolute_path(F.col("uri")).alias("pasta"))


def get_latest_file_versions(files_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest version of each file, breaking ties by the highest ``tie_breakers``.

    A watcher's ``poll`` number, if present, takes precedence over the modification time: a file
    renamed over another keeps its older timestamp, and a deletion has none.
    """
    poll_columns = ["poll"] if "poll" in files_df.columns else []
    sort_key = F.struct(
        *poll_columns, "modificado_em", *tie_breakers, F.xxhash64("conteudo")
    )
    latest = F.max_by(F.struct(*files_df.drop(*FILE_KEY).columns), sort_key).alias(
        "latest"
    )
    return files_df.groupBy(*FILE_KEY).agg(latest).select(*FILE_KEY, "latest.*")


def output_path() -> Column:
    """Build a file's output path from its folder and name, relative to an output root.

    Names come from data, so anything that could allow path traversal or hide the file is
    percent-encoded. An absolute ``pasta`` is placed under the root like a relative one.
    """
    folder = F.regexp_replace(_escape_path_segment("pasta"), r"\A/", "")
    name = F.replace(_escape_path_segment("nome"), F.lit("/"), F.lit("%2F"))
    path = F.concat(folder, F.lit("/"), name)
    for prefix_pattern, replacement in ((r"\.", "%2E"), ("_", "%5F"), ("/", "%00/")):
        path = F.regexp_replace(path, f"(?<![^/]){prefix_pattern}", replacement)
    return path


def with_contents(
    files_df: DataFrame, root: str, *, skip_missing: bool = False
) -> DataFrame:
    """Add ``conteudo`` by reading each ``path`` under ``root``, without listing any folder."""
    root_uri = HadoopFolder(files_df.sparkSession, root).uri

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_task_file_system(root_uri)
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                try:
                    with filesystem.open_input_file(f"{root_path}/{path}") as stream:
                        content = pa.array([stream.read()])
                except FileNotFoundError:
                    if not skip_missing:
                        raise
                else:
                    yield batch.slice(index, 1).append_column("conteudo", content)

    schema = StructType(list(files_df.schema)).add("conteudo", "binary")
    return files_df.repartition(estimate_task_count(files_df), "path").mapInArrow(
        read_contents, schema
    )


def _is_workbook() -> Column:
    suffix_pattern = "|".join(map(re.escape, WORKBOOK_SUFFIXES))
    return F.col("nome").rlike(rf"(?:{suffix_pattern})\z")


def _escape_path_segment(column: str) -> Column:
    escaped = F.col(column)
    for character in _PATH_ESCAPE_CHARS:
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return escaped


def _folder_uri() -> Column:
    return F.regexp_replace("path", r"/[^/]*\z", "")


def _absolute_path(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A[^/]*:/+", "/")


def _to_file_records(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        _absolute_path(_folder_uri()).alias("pasta"),
        F.substring_index("path", "/", -1).alias("nome"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modificado_em"),
        F.col("content").alias("conteudo"),
    )


def _list_empty_workbooks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["folder"].to_pylist()):
        filesystem, folder = resolve_task_file_system(uri)
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            if entry.size == 0 and entry.base_name.endswith(WORKBOOK_SUFFIXES):
                metadata = {
                    "path": f"{uri}/{entry.base_name}",
                    "modificationTime": entry.mtime,
                }
                yield pa.RecordBatch.from_pylist(
                    [{**metadata, "length": 0, "content": b""}]
                )
