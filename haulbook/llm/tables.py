"""Read corpus tables and assign documents to folds for train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int, key: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``.

    The result is false for a null key.
    """
    return (F.crc32(F.col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
