"""Analyses of the free-text notes: extracted fields and data entry issues that break parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.conventions import TRIP_KEYWORD
from haulbook.functions.dates import days_since_nearest, truncate_to_month
from haulbook.functions.notes import (
    has_date_marker,
    marker,
    service_day,
    service_word,
    trip_number,
)
from haulbook.functions.text import contains_ignoring_case, strip
from haulbook.operators.rows import count_where
from haulbook.plans.lookups import with_trip
from haulbook.sources.tables import Source, open_tables

NOTE_COLUMN = "dc_observacao"


def note_fields_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the trip number, service date and service word from each shipment's note."""
    return open_tables(spark, source).shipments.select(
        "processo_id",
        trip_number(NOTE_COLUMN).alias("viagem"),
        service_day(NOTE_COLUMN, "day").alias("data_processo"),
        has_date_marker(NOTE_COLUMN).alias("from_note"),
        service_word(NOTE_COLUMN).alias("label_word"),
    )


def note_label_words(spark: SparkSession, source: Source) -> DataFrame:
    """Count usage of each service word to reveal spelling variants that split billing labels."""
    parsed = open_tables(spark, source).shipments.withColumn(
        "word", service_word(NOTE_COLUMN)
    )
    return (
        parsed.dropna(subset="word")
        .groupBy("word")
        .agg(
            F.count("*").alias("shipments"),
            F.count_distinct("pessoa_cliente_id").alias("customers"),
            F.min("processo_id").alias("first_processo_id"),
        )
    )


def note_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count notes with a trip, a date marker, an unparsed trip or no text, by branch and month."""
    return (
        with_trip(open_tables(spark, source).shipments)
        .groupBy("filial_id", truncate_to_month("day").alias("month"))
        .agg(
            F.count("*").alias("shipments"),
            *count_where(
                with_trip=F.isnotnull("viagem"),
                with_marker=has_date_marker(NOTE_COLUMN),
                near_misses=F.isnull("viagem")
                & contains_ignoring_case(NOTE_COLUMN, TRIP_KEYWORD),
                blank=F.isnull(NOTE_COLUMN) | (strip(NOTE_COLUMN) == ""),
            ),
        )
    )


def service_date_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lag in days from the note's service date to the shipment date, per branch.

    The lag is at most two years in either direction, so a small histogram gives exact quantiles.
    """
    with_marker = open_tables(spark, source).shipments.filter(
        F.isnotnull("day") & has_date_marker(NOTE_COLUMN)
    )
    histogram = (
        with_marker.groupBy("filial_id", "day", marker(NOTE_COLUMN).alias("marker"))
        .count()
        .groupBy("filial_id", days_since_nearest("day", "marker").alias("lag"))
        .agg(F.sum("count").alias("marked"))
        .withColumn(
            "possible", F.when(F.isnotnull("lag"), F.col("marked")).otherwise(0)
        )
    )
    branch_window = Window.partitionBy("filial_id")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("possible").over(branch_window.orderBy("lag")),
            "size": F.sum("possible").over(branch_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("size") * percent, F.col("lag"))
        )

    return cumulative.groupBy("filial_id").agg(
        F.sum("marked").alias("marked"),
        F.sum(F.col("marked") - F.col("possible")).alias("impossible"),
        F.try_divide(F.sum(F.col("lag") * F.col("possible")), F.sum("possible")).alias(
            "mean_lag"
        ),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
    )
