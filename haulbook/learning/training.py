"""Shared training utilities: time-based split, deterministic inputs and smoothed category means."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.text import ColumnOrName, as_column

# Models are trained on shipments before this date and score shipments on or after it.
SCORING_START = date(2025, 7, 1)

_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 4


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into a ``features`` vector. The columns must not contain nulls."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort so the layout depends only on the unique ``key`` and ``row_count``.

    MLlib seeds its sampling per partition, so a model would otherwise change with the input's
    file layout or the size of the cluster.
    """
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _ROWS_PER_TASK))
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def deterministic_sum(value: ColumnOrName) -> Column:
    """Sum doubles to nine decimal places, so that the result is independent of row order."""
    return F.sum(as_column(value).cast("decimal(24,9)")).cast("double")


def smoothed_mean(
    value_sum: Column, count: Column, prior: float, prior_weight: float
) -> Column:
    """Return a group's mean, shrunk towards ``prior`` with a pseudo-count of ``prior_weight``."""
    return (F.zeroifnull(value_sum) + prior * prior_weight) / (
        F.zeroifnull(count) + prior_weight
    )
