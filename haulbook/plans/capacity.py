"""Join cost analyses for capacity planning: hot keys, report shuffle volume and bucketing."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.operators.keys import KeySet
from haulbook.operators.rows import count_where, union_by_name
from haulbook.operators.skew import (
    SKETCH_COUNTERS,
    guaranteed_detection_share,
    find_heavy_hitters,
)
from haulbook.plans.controls import FOREIGN_KEYS
from haulbook.plans.lookups import build_join_key_sets
from haulbook.plans.plates import plate_reconcile
from haulbook.plans.report import (
    DEFAULT_REQUEST,
    ReportRequest,
    billing_report,
    select_shipments,
)
from haulbook.session import materialize, generate_work_path
from haulbook.sources.buckets import bucket_sources
from haulbook.sources.tables import TABLE_KEYS, Source, open_tables


def join_key_hotspots(
    spark: SparkSession, source: Source, one_in: int = 200
) -> DataFrame:
    """For each foreign key in the report, find values with at least ``1 / one_in`` of references.

    These are the skewed keys that a join must split. A sketch finds candidates with no false
    negatives, and a second scan computes exact counts for only those, so the many rare keys are
    never shuffled. ``link_rows`` is the foreign key's total number of non-null references.
    """
    if not 1 <= one_in <= 1 / guaranteed_detection_share():
        raise ValueError(
            f"a sketch of {SKETCH_COUNTERS} counters cannot find one in {one_in}"
        )
    tables = open_tables(spark, source)
    reference_dfs = []
    for table, foreign_keys in groupby(
        sorted(FOREIGN_KEYS), lambda fk: fk.partition(".")[0]
    ):
        fk_structs = [
            F.struct(F.lit(fk), F.col(fk.partition(".")[2]).cast("string"))
            for fk in foreign_keys
        ]
        reference_dfs.append(
            tables.read(table).select(
                F.inline(F.array(*fk_structs)).alias("link", "value")
            )
        )
    references_df = union_by_name(*reference_dfs).dropna()

    candidates_df = find_heavy_hitters(references_df, "value", ["link"]).filter(
        F.col("peak_share") >= 1 / one_in
    )
    candidates_df = materialize(
        candidates_df.select("link", "value", F.col("value").alias("hot_value"))
    )
    flagged_df = lookup(
        references_df, broadcast_if_small(candidates_df), ["link", "value"]
    )
    counts_df = materialize(
        flagged_df.groupBy("link", "hot_value").agg(F.count("*").alias("row_count"))
    )
    totals_df = counts_df.groupBy("link").agg(F.sum("row_count").alias("link_rows"))
    is_hot = F.col("row_count") * one_in >= F.col("link_rows")
    return lookup(counts_df.dropna(), totals_df, "link", "inner", where=is_hot)


def report_screening(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count the rows of each large table that remain after each of a report's filtering steps.

    Only the ``past_filter`` rows would be shuffled for a selection too large to broadcast. If they
    far outnumber the ``needed`` rows, increase the filter size limit. ``by_bitmap`` indicates that
    the filter is exact, so no join follows it.
    """
    tables = open_tables(spark, source)

    def build_filter_funnel(table: str, key_set: KeySet) -> DataFrame:
        df, column = tables.read(table), TABLE_KEYS[table]
        in_range = key_set.in_range(column)
        passes_filter = key_set.passes(df, column)
        steps_df = union_by_name(
            df.select(in_range.alias("in_range"), passes_filter.alias("passed")),
            key_set.select(df, column).select(F.lit(True).alias("needed")),
        )
        counts = count_where(
            row_count=F.isnull("needed"),
            in_key_range=F.col("in_range"),
            past_filter=F.col("passed"),
            needed=F.col("needed"),
        )
        by_bitmap = F.lit(key_set.fits_bitmap(df, column)).alias("by_bitmap")
        return steps_df.agg(F.lit(table).alias("source_table"), *counts, by_bitmap)

    selection = select_shipments(tables, request.customer, request.period)
    key_sets, _ = build_join_key_sets(tables, selection)
    return union_by_name(
        *[build_filter_funnel(table, key_set) for table, key_set in key_sets.items()]
    )


def bucketed_plate_check(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket shipments and legs into a new working folder, and check every leg's plate there."""
    bucketed_tables = bucket_sources(
        open_tables(spark, source), generate_work_path(spark, "buckets")
    )
    return plate_reconcile(spark, bucketed_tables)


def bucketed_billing_report(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Bucket all large tables of the report into a new working folder, and run the report there."""
    tables = open_tables(spark, source)
    folder = generate_work_path(spark, "buckets")
    return billing_report(
        spark, bucket_sources(tables, folder, for_reports=True), request
    )
