"""Read xlsx workbooks into a single DataFrame of sheet rows, and write such rows to workbooks.

A *sheet row* has ``linha`` (row number), ``cells`` (string values by position, null if blank) and
``kinds`` (one type code per cell, distinguishing numbers from text). On read, rows also include
their file's ``header`` and ``error``. Every file yields a header row (``linha`` 1), even if it is
empty or unreadable, so a single pass produces both file-level and row-level data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from haulbook.functions.text import ColumnOrName, as_column
from haulbook.session import cap_size_settings, estimate_task_count
from haulbook.sources.storage import (
    HadoopFolder,
    replace_file,
    resolve_task_file_system,
)
from haulbook.sources.xlsx import (
    NUMBER,
    TEXT,
    read_first_sheet,
    render_rows_xml,
    split_sheet,
    write_sheet,
)

HEADER_ROW = 1

_SHEET_SCHEMA = "linha bigint, cells array<string>, kinds string, header array<string>, error string"
_ROWS_PER_BATCH = 4096
_ROWS_PER_BLOCK = 128
_BLOCK_CODEC = "zstd"

# XML is many times larger than the cell values, so render only about this many cells at a time.
_CELLS_PER_SLICE = 1 << 15

# Cap the Arrow batch size, since a Python worker holds several copies of each batch in memory.
_BATCH_BYTES = 2 << 20

# Large sheets are read in splits of this many bytes of XML.
_PIECE_BYTES = 8 << 20

# Spreadsheets have 15 digits of precision, so longer IDs are written as text.
_LARGEST_EXACT_NUMBER = 10**15 - 1


def read_sheets(
    files_df: DataFrame, *, skip_repartition: bool = False, headers_only: bool = False
) -> DataFrame:
    """Parse the first sheet of each file in ``conteudo``, passing other columns through.

    Parsing costs far more than shuffling the bytes, so files are first repartitioned across all
    tasks, regardless of folder, unless ``skip_repartition`` is set. An invalid or truncated xlsx
    file yields only a header row with its ``error``. With ``headers_only``, each file is still
    parsed in full, but its data rows are not returned.
    """
    metadata_df = files_df.drop("conteudo")
    if not skip_repartition:
        files_df = files_df.repartition(
            estimate_task_count(files_df), *metadata_df.columns
        )
    schema = StructType([*metadata_df.schema, *StructType.fromDDL(_SHEET_SCHEMA)])
    return files_df.mapInArrow(
        lambda batches: _parse_workbook_batches(batches, headers_only), schema
    )


def read_written_rows(files_df: DataFrame) -> DataFrame:
    """Return the same data rows as :func:`read_sheets`, for files with a complete header.

    Decompressing a sheet is much faster than parsing its cells, so a single task splits each large
    sheet written by :func:`write_sheets`, and the splits are parsed in parallel.
    """
    split_bytes = _PIECE_BYTES

    def split_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["conteudo"]):
                metadata = batch.drop_columns("conteudo").slice(index, 1)
                for split_id, split in enumerate(
                    split_sheet(content.as_py(), split_bytes)
                ):
                    split_metadata = metadata.append_column(
                        "_piece", pa.array([split_id])
                    )
                    yield split_metadata.append_column("conteudo", pa.array([split]))

    split_schema = StructType.fromDDL("_piece bigint, conteudo binary")
    splits_df = files_df.mapInArrow(
        split_workbooks, StructType([*files_df.drop("conteudo").schema, *split_schema])
    )
    return read_sheets(splits_df).filter(is_data_row()).drop("_piece")


def write_sheets(rows_df: DataFrame, root: str) -> None:
    """Write sheet rows as one workbook per ``path`` (relative to ``root``), overwriting each file.

    Rows are rendered to XML blocks in parallel before the shuffle. The blocks are then partitioned
    by file and sorted (at most one full sheet per file), so the writer only streams them into the
    zip. Blocks are compressed because sorting a full sheet's raw XML would take over a gigabyte.
    """
    root_uri = HadoopFolder(rows_df.sparkSession, root).uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_task_file_system(root_uri)
        for path, file_blocks in groupby(_blocks(batches), itemgetter(0)):
            with replace_file(file_system, f"{folder}/{path}") as stream:
                write_sheet(stream, map(itemgetter(1), file_blocks))
            yield pa.record_batch({"path": [path]})

    projected_df = rows_df.select("path", "linha", "cells", "kinds")
    written_paths_df = (
        projected_df.mapInArrow(
            _render_xml_blocks, "path string, linha bigint, size int, markup binary"
        )
        .repartition("path")
        .sortWithinPartitions("path", "linha")
        .mapInArrow(write_partition, "path string")
    )
    with cap_size_settings(
        rows_df.sparkSession, _BATCH_BYTES, "spark.sql.execution.arrow.maxBytesPerBatch"
    ):
        written_paths_df.write.format("noop").mode("append").save()


def is_data_row() -> Column:
    """Return whether a sheet row is a data row rather than its file's header row."""
    return F.col("linha") > HEADER_ROW


def header_names() -> Column:
    """Return the non-blank header names in column order."""
    return F.array_compact("header")


def missing_columns(names: Sequence[str]) -> Column:
    """Return the ``names`` missing from the header, in order, or null for an unreadable file."""
    return F.array_except(F.lit(list(names)), "header")


def cell(name: str | Column) -> Column:
    """Return the value in the first column named ``name``, or null if it is blank or missing."""
    return F.get("cells", _position(name) - 1)


def is_number_cell(name: str | Column) -> Column:
    """Return whether the cell in column ``name`` is stored as a number."""
    return F.left("kinds", _position(name)).endswith(NUMBER)


def normalized_cell(name: str | Column) -> Column:
    """Like :func:`cell`, but normalize numbers to their shortest form, e.g. ``12.0`` to ``12``."""
    trimmed = F.regexp_replace(cell(name), r"(\.[0-9]*[1-9])0+\z|\.0*\z", "$1")
    normalized = F.regexp_replace(
        trimmed, r"\A(?:-(?=0+\z)|\+|(-))?(?:0(?=[0-9]))*", "$1"
    )
    return F.when(is_number_cell(name), normalized).otherwise(cell(name))


def with_text_cells(
    rows_df: DataFrame, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Set text cells by header name, overwriting existing columns and appending new ones."""
    header = F.concat("header", missing_columns(list(values)))
    updates = {name: as_column(value) for name, value in values.items()}

    def resolve_value(name: Column, index: Column) -> Column:
        replacement = F.coalesce(
            *[F.when(name == key, text) for key, text in updates.items()]
        )
        return F.when(name.isin(*updates), replacement).otherwise(F.get("cells", index))

    def resolve_kind(name: Column, index: Column) -> Column:
        existing_kind = F.rpad(F.substr("kinds", index + 1, F.lit(1)), 1, TEXT)
        return F.when(name.isin(*updates), TEXT).otherwise(existing_kind)

    return rows_df.withColumn("header", header).withColumns(
        {
            "cells": F.when(
                is_data_row(), F.transform("header", resolve_value)
            ).otherwise(F.col("header")),
            "kinds": F.array_join(F.transform("header", resolve_kind), ""),
        }
    )


def to_sheet_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to sheet cells. ``df`` must already have ``path`` and ``linha``."""

    def infer_kind(name: str) -> Column:
        if not isinstance(df.schema[name].dataType, IntegralType):
            return F.lit(TEXT)
        fits_precision = F.col(name).between(
            -_LARGEST_EXACT_NUMBER, _LARGEST_EXACT_NUMBER
        )
        return F.when(fits_precision, NUMBER).otherwise(TEXT)

    cells = F.array(*[F.col(name).cast("string") for name in columns])
    kinds = F.concat(*map(infer_kind, columns))
    return df.select("path", "linha", cells.alias("cells"), kinds.alias("kinds"))


def build_header_rows(files_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Build a header row for each ``path`` in ``files_df``."""
    return files_df.select(
        "path",
        F.lit(HEADER_ROW).cast("bigint").alias("linha"),
        F.lit(list(header)).alias("cells"),
        F.lit(TEXT * len(header)).alias("kinds"),
    )


def _position(name: str | Column) -> Column:
    """Return the 1-based position of a header name, or 0 (matching no cell) if it is missing."""
    return F.array_position("header", name).cast("int")


def _parse_workbook_batches(
    batches: Iterable[pa.RecordBatch], headers_only: bool
) -> Iterator[pa.RecordBatch]:
    """Parse workbooks, combining small files to reduce per-batch overhead in Python and Spark."""
    for batch in batches:
        metadata = batch.drop_columns("conteudo")
        buffer = []
        row_count = 0
        for index, content in enumerate(batch["conteudo"]):
            header, error, chunks = _parse_workbook(content.as_py())
            for chunk in chunks[:1] if headers_only else chunks:
                buffer.append((index, header, error, chunk))
                row_count += chunk.num_rows
                if row_count >= _ROWS_PER_BATCH:
                    yield _build_batch_with_file_metadata(metadata, buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield _build_batch_with_file_metadata(metadata, buffer)


def _build_batch_with_file_metadata(
    metadata: pa.RecordBatch, parsed_chunks: list[tuple]
) -> pa.RecordBatch:
    """Combine chunks into one batch, adding the file's metadata, header and error to each row."""
    file_indices, headers, errors, chunks = zip(*parsed_chunks)
    headers_and_errors = pa.record_batch(
        {
            "header": pa.array(headers, pa.list_(pa.string())),
            "error": pa.array(errors, pa.string()),
        }
    )
    chunk_indices = np.repeat(
        np.arange(len(chunks)), [chunk.num_rows for chunk in chunks]
    )
    [rows] = pa.Table.from_batches(chunks).combine_chunks().to_batches()
    parts = (
        metadata.take(np.array(file_indices)[chunk_indices]),
        rows,
        headers_and_errors.take(chunk_indices),
    )
    return pa.record_batch(
        {name: part[name] for part in parts for name in part.column_names}
    )


def _parse_workbook(
    content: bytes,
) -> tuple[list[str | None] | None, str | None, list[pa.RecordBatch]]:
    """Parse a file into ``(header, error, row chunks)``, padding the header to the widest row."""
    header_row = (HEADER_ROW, [], "")
    width = 0
    chunks = []
    try:
        rows = read_first_sheet(content)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            width = max(width, *(len(cells) for _, cells, _ in chunk))
            if chunk[0][0] == HEADER_ROW:
                header_row = chunk.pop(0)
            if chunk:
                chunks.append(_to_arrow(chunk))
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, zlib and XML libraries.
        return (
            None,
            f"{type(error).__name__}: {error}",
            [_to_arrow([(HEADER_ROW, None, None)])],
        )
    return (
        header_row[1] + [None] * (width - len(header_row[1])),
        None,
        [_to_arrow([header_row]), *chunks],
    )


def _to_arrow(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema(
        {"linha": pa.int64(), "cells": pa.list_(pa.string()), "kinds": pa.string()}
    )
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_cells = np.cumsum(batch["cells"].value_lengths().to_numpy())
        slice_starts = np.flatnonzero(
            np.diff(cumulative_cells // _CELLS_PER_SLICE, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch[start:stop]


def _render_xml_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Render a file's consecutive rows as compressed XML blocks, keyed by first row number."""
    for batch in _slice_batches(batches):
        paths, row_numbers = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("path", "linha")
        )
        is_block_start = row_numbers % _ROWS_PER_BLOCK == 0
        is_block_start[:1] = True
        is_block_start[1:] |= (paths[1:] != paths[:-1]) | (
            row_numbers[1:] != row_numbers[:-1] + 1
        )
        block_starts = np.flatnonzero(is_block_start)
        xml_blocks = render_rows_xml(
            batch["linha"], batch["cells"], batch["kinds"], block_starts
        )
        compressed = [
            pa.compress(block.as_buffer(), _BLOCK_CODEC, asbytes=True)
            for block in xml_blocks
        ]
        block_keys = batch.select(["path", "linha"]).take(block_starts)
        block_metadata = block_keys.append_column("size", pc.binary_length(xml_blocks))
        yield block_metadata.append_column("markup", pa.array(compressed, pa.binary()))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield each block's path and XML, decompressing lazily, one block at a time."""
    for batch in batches:
        paths = batch["path"].to_pylist()
        sizes = batch["size"].to_pylist()
        for path, size, compressed in zip(paths, sizes, batch["markup"]):
            yield path, pa.decompress(
                compressed.as_buffer(), size, _BLOCK_CODEC, asbytes=True
            )
