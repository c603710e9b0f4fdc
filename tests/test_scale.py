"""Scalability tests: skewed keys are spread across tasks, and scans read only the required data."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulbook.operators.joins import join_children, lookup
from haulbook.operators.keys import FILTER_BYTES_SETTING
from haulbook.plans import charges, fleet, plates, trips
from haulbook.plans.audit import audit_rows
from haulbook.plans.lookups import filter_by_customer_name, prune_tables_to_shipments
from haulbook.plans.report import DEFAULT_REQUEST, report_rows, select_shipments
from haulbook.plans.stages.report import shipments_in_period
from haulbook.plans.stages.values import freight_shares
from haulbook.sources.stored import UpsertTable
from haulbook.sources.tables import open_tables
from tests.scenario import REQUEST, TABLES, shipment
from tests.support import assert_rows

ROW_COUNT = 90_000


@pytest.fixture
def small_cluster(configure):
    """Lower Spark's size thresholds so that small tables get the same plans as large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark, hot_key):
    """Return a DataFrame in which a third of the rows have ``hot_key`` as their key."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, ROW_COUNT, 1, 16).select(
        key.alias("k"), F.xxhash64("id").alias("payload")
    )


def assert_balanced_partitions(df):
    stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), *map(F.max, df.columns)
    )
    sizes = [row[1] for row in stats_df.collect()]
    assert sum(sizes) >= ROW_COUNT and max(sizes) < ROW_COUNT / 10


@pytest.mark.parametrize("hot_key", [1, None])
def test_lookup_against_aggregate_splits_hot_key(spark, small_cluster, hot_key):
    totals_df = spark.range(ROW_COUNT).groupBy(F.abs("id").alias("k")).count()
    joined_df = lookup(
        create_skewed_df(spark, hot_key), totals_df, "k", spread_by="payload"
    )
    assert_balanced_partitions(
        lookup(joined_df, totals_df.withColumnRenamed("count", "again"), "k")
    )


def test_join_children_splits_hot_parent_key(spark, small_cluster):
    parents_df = spark.range(ROW_COUNT).select(F.abs("id").alias("k"))
    assert_balanced_partitions(
        join_children(parents_df, create_skewed_df(spark, 1), "k")
    )


def test_audited_report_uses_only_native_distributed_operators(
    spark, dirty_dir, small_cluster, plan_of
):
    tables = open_tables(spark, dirty_dir)
    plan = plan_of(
        audit_rows(report_rows(tables, DEFAULT_REQUEST), tables.rules, tables.tracker)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "analysis",
    [
        charges.charges_widen,
        charges.business_line_charges,
        fleet.assignment_timeline,
        fleet.unregistered_plates,
        plates.plate_mismatch_causes,
        trips.trips_billed_twice,
    ],
)
def test_plan_avoids_cross_join_forced_broadcast_and_single_partition(
    spark, dirty_dir, small_cluster, plan_of, analysis
):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition", plan_of(analysis(spark, dirty_dir))
    )


def test_period_filter_and_projection_are_pushed_down(spark, dirty_dir, plan_of):
    plan = plan_of(shipments_in_period(spark, dirty_dir))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(dt_processo.*LessThan\(dt_processo", plan
    )
    assert "ReadSchema: struct<id:bigint,dt_processo:timestamp_ntz>" in plan


def test_selective_customer_filter_avoids_shuffling_shipments(
    spark, data_root, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    tables = open_tables(spark, data_root / "sf0.1")
    assert "hashpartitioning" not in plan_of(
        filter_by_customer_name(tables.shipments, tables, "quinzaro")
    )
    assert "Broadcast" not in plan_of(
        filter_by_customer_name(tables.shipments, tables, "")
    )


def test_report_pushes_shipment_id_range_to_charges_scan(spark, dirty_dir, plan_of):
    plan = plan_of(report_rows(open_tables(spark, dirty_dir), DEFAULT_REQUEST))
    assert re.search(
        r"PushedFilters:.*LessThanOrEqual\(processo_id.*In\(comp_valor_id", plan
    )


@pytest.mark.parametrize(
    "room, exact_cut", [(1, "Join LeftSemi"), (1 << 20, "Filter .*getbit")]
)
def test_report_filters_unrelated_charges_before_deduplicating(
    spark, dirty_dir, small_cluster, configure, room, exact_cut
):
    configure({FILTER_BYTES_SETTING: str(room)})
    report_df = report_rows(open_tables(spark, dirty_dir), DEFAULT_REQUEST)
    plan_lines = report_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if re.search("Relation.*vl_comp", line)
    ]
    assert scan_indices
    for i in scan_indices:
        downstream_ops = (
            line
            for line in reversed(plan_lines[:i])
            if re.search("Join|Aggregate|getbit", line)
        )
        assert re.search(exact_cut, next(downstream_ops))


def test_invoice_links_and_fleet_are_pruned_to_selected_shipments(
    spark, make_tables, small_cluster
):
    table_overrides = {
        "finreceber_parcela": [(10, 1), (11, 4), (12, 3)],
        "fatura_receber_parcela": [(9, 10), (7, 11), (8, 12)],
        "view_equipamento": [(1, "ABC-1234"), (2, "IDLE")],
        "equipamento_negocio": [(1, 5), (2, 6)],
    }
    tables = open_tables(spark, make_tables(**TABLES | table_overrides))
    pruned = prune_tables_to_shipments(
        tables, select_shipments(tables, REQUEST.customer, REQUEST.period)
    )
    assert_rows(pruned.invoice_links, [(9, 10), (8, 12)])
    assert_rows(pruned.assignments, [(1, 5, None, None)])


@pytest.mark.parametrize("analysis", [charges.leg_charge_proration, freight_shares])
def test_skewed_leg_charge_join_is_balanced_across_partitions(
    spark, make_tables, configure, analysis
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    data_dir = make_tables(
        processo=[shipment(n, "2025-01-02") for n in (1, 2)],
        processo_rodoviario=[(1, "A", Decimal(1))] * 2_000 + [(2, "B", Decimal(1))],
        processo_comp_valor_c=[(1, 1, Decimal(5))] * 2_000 + [(2, 1, Decimal(5))],
    )
    counts_df = analysis(spark, data_dir).groupBy(F.spark_partition_id()).count()
    sizes = [row[1] for row in counts_df.collect()]
    assert sum(sizes) == 4_000_001 and max(sizes) < sum(sizes) / 10


def test_upsert_table_lookup_prunes_partitions(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id bigint", ["id"], F.floor(F.col("id") / 10))
    table.upsert(spark.range(100))
    [path] = table.rows_for(spark.range(42, 45), "id").inputFiles()
    assert "/part=4/" in path


def test_top_plates_applies_partial_limit_before_shuffle(spark, dirty_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(plates.top_mismatch_plates(spark, dirty_dir)),
    )
