"""Test that bucketed tables match their sources while avoiding shuffles and task skew."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haulbook import cli
from haulbook.operators.keys import FILTER_BYTES_SETTING, build_key_sets
from haulbook.plans import capacity, capacity_sql, fleet, fleet_sql
from haulbook.session import materialize
from haulbook.sources.buckets import BucketedTables, bucket_sources
from haulbook.sources.tables import SCHEMAS, Tables, open_tables
from tests.scenario import TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    read_manifest_paths,
    count_shuffled_rows,
)

# Simulate a key set too large for broadcast joins, bitmaps and Bloom filters.
NO_BROADCAST_OR_FILTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    FILTER_BYTES_SETTING: "1",
}


def test_salted_buckets_match_source_in_new_session(spark, dirty_dir, tmp_path):
    bucket_dir = f"{tmp_path}/d'água 100%"
    session = spark.newSession()
    bucket_sources(
        open_tables(spark, dirty_dir), bucket_dir, buckets=3, rows_per_lane=2
    )
    unbucketed = open_tables(session, dirty_dir)
    bucketed = BucketedTables(session, bucket_dir, unbucketed)
    for table_name in ("processo", "processo_rodoviario"):
        assert_rows(bucketed.read(table_name), unbucketed.read(table_name))
    expected_df = unbucketed.shipment_legs()
    assert_rows(bucketed.shipment_legs().select(*expected_df.columns), expected_df)
    business_lines_df = fleet.leg_business_lines(session, bucketed)
    assert_matches_sql(business_lines_df, dirty_dir, fleet_sql.LEG_BUSINESS_LINES)
    assert session.catalog.listTables() == []


def test_bucketed_join_avoids_shuffle_and_splits_skewed_key(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    legs = [(7 if n % 3 == 0 else n, "the same plate") for n in range(30_000)]
    tables = Tables.of(
        processo=create_df(spark, SCHEMAS["processo"], [(n,) for n in range(30_000)]),
        processo_rodoviario=create_df(spark, SCHEMAS["processo_rodoviario"], legs),
    )
    joined_df = bucket_sources(
        tables, tmp_path, buckets=24, rows_per_lane=100
    ).shipment_legs()
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 2
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("equipamento_tracao")
    )
    _, row_counts, leg_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(leg_counts)) == (40_000, 30_000) and max(
        leg_counts
    ) < 3_000


def test_failed_write_preserves_previous_buckets(spark, make_tables, tmp_path):
    source_dir = make_tables(**TABLES)
    bucket_dir = f"{tmp_path}/buckets"
    tables = open_tables(spark, source_dir)
    with pytest.raises(FileNotFoundError):
        BucketedTables(spark, bucket_dir, tables)
    cli.main(f"bucket --tables {source_dir} --count 2 --output {bucket_dir}".split())
    failing_df = tables.read("processo").filter(
        F.isnull(F.assert_true(F.col("id") < 3))
    )
    with pytest.raises(PySparkException):
        bucket_sources(tables.replacing(processo=failing_df), bucket_dir)
    options = (
        f"--tables {make_tables()} --buckets {bucket_dir} --output {tmp_path}/legs"
    )
    cli.main(f"analyse shipment_legs {options}".split())
    actual_df = spark.read.parquet(f"{tmp_path}/legs").select("processo_id")
    assert_rows(actual_df, [(1,), (1,), (2,), (3,), (4,)])


def test_shuffles_only_keys_when_key_set_exceeds_filter_limit(
    spark, make_tables, tmp_path, configure
):
    charges = [(700 if n % 3 == 0 else n, 2) for n in range(30_000)] + [(None, 2)] * 500
    tables = open_tables(spark, make_tables(processo_comp_valor_c=charges))
    bucketed = bucket_sources(tables, tmp_path, 24, rows_per_lane=100, for_reports=True)
    configure(NO_BROADCAST_OR_FILTER_CONF)
    selected_ids = [None, 700, *range(0, 40_000, 100)]
    [key_set] = build_key_sets(
        materialize(create_df(spark, "id int", zip(selected_ids))), "id"
    )
    matched_df = bucketed.rows_with("processo_comp_valor_c", key_set)
    assert count_shuffled_rows(matched_df) < 2_000
    assert_rows(
        matched_df, [(key, 2, None) for key, _ in charges if key and key % 100 == 0]
    )
    partition_counts_df = matched_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) < 2_000


def test_bucketed_billing_report_matches_sql(spark, dirty_dir, configure):
    configure(NO_BROADCAST_OR_FILTER_CONF)
    report_df = capacity.bucketed_billing_report(spark, dirty_dir)
    assert assert_matches_sql(
        report_df, dirty_dir, capacity_sql.BUCKETED_BILLING_REPORT
    )


def test_buckets_are_rebuilt_only_when_source_changes(spark, make_tables, tmp_path):
    shipment = {"id": 1, "filial_id": 5}
    legs = [(1, "A"), (1, "A"), (2, None)]

    def refresh_buckets(shipment, legs):
        source_dir = make_tables(processo=[shipment], processo_rodoviario=legs)
        cli.main(
            f"bucket --tables {source_dir} --count 2 --if-changed --output {tmp_path}".split()
        )
        return read_manifest_paths(tmp_path)

    initial_paths = refresh_buckets(shipment, legs)
    assert refresh_buckets(shipment, legs[::-1]) == initial_paths
    changed_dir = make_tables(
        processo=[{"id": 1, "config_id": 5}], processo_rodoviario=legs
    )
    assert BucketedTables(
        spark, tmp_path, open_tables(spark, changed_dir)
    ).outdated() == ["processo"]
    assert refresh_buckets(shipment, [(1, "B"), (1, "B"), (2, None)]) != initial_paths
