"""Test Bloom filters, bitmaps and key sets for bounded size, no false negatives and exact results."""

import re

import pytest
from pyspark.sql import functions as F

from haulbook.operators.bitmap import KeyBitmap
from haulbook.operators.bloom import BloomFilter
from haulbook.operators.keys import FILTER_BYTES_SETTING, filter_by_keys, build_key_sets
from haulbook.plans.capacity import report_screening
from haulbook.plans.capacity_sql import REPORT_ROWS_NEEDED
from haulbook.plans.report import REPORT_COLUMNS, DEFAULT_REQUEST, report_rows
from haulbook.plans.report_sql import BILLING_REPORT
from haulbook.session import materialize
from haulbook.sources.tables import open_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    count_shuffled_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SATURATED_FILTER_CONF = NO_BROADCAST_CONF | {FILTER_BYTES_SETTING: "8"}


@pytest.mark.parametrize(
    "room, passing", [(1 << 20, 0.007), (50_000, 0.04), (12_500, 0.42)]
)
def test_bloom_filter_fits_size_limit_without_false_negatives(spark, room, passing):
    bloom = BloomFilter.of(spark.range(0, 500_000, 10), 50_000, room)
    [[num_words]] = bloom.bits.select(F.size("bits")).collect()
    assert num_words == min(room, 100_000) // 8
    probes_df = spark.range(500_000).selectExpr(
        "id % 10 = 0 AS is_key", "int(id) AS id"
    )
    pass_rate = F.avg(bloom.may_hold(F.col("id")).cast("int"))
    pass_rates = dict(probes_df.groupBy("is_key").agg(pass_rate).collect())
    assert pass_rates[True] == 1 and 0 < pass_rates[False] < passing


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF, SATURATED_FILTER_CONF])
def test_filter_by_keys_is_exact_with_null_and_duplicate_keys(
    spark, configure, settings
):
    configure(settings)
    rows = [
        (key, n) for n, key in enumerate([None, "", "ç", *map(str, range(300))] * 2)
    ]
    for keys in ([None, "", "ç", "ç", *map(str, range(0, 300, 3))], [None]):
        keys_df = materialize(
            create_df(spark, "wanted string", [(key,) for key in keys])
        )
        filtered_df = filter_by_keys(
            create_df(spark, "k string, n int", rows), "k", keys_df, "wanted"
        )
        assert_rows(
            filtered_df, [row for row in rows if row[0] is not None and row[0] in keys]
        )


def test_filter_by_keys_prunes_unmatched_rows_before_shuffle(spark, configure):
    configure(NO_BROADCAST_CONF)
    keys_df = materialize(spark.range(0, 200_000, 100))
    df = materialize(spark.range(200_000))
    assert (
        2 * 2_000
        <= count_shuffled_rows(filter_by_keys(df, "id", keys_df, "id"))
        < 8_000
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF, SATURATED_FILTER_CONF])
@pytest.mark.parametrize("step", [1, 1_000], ids=["close", "far apart"])
def test_exclude_returns_exactly_the_unmatched_rows(spark, configure, settings, step):
    configure(settings)
    rows = list(enumerate([None, *range(-9 * step, 400 * step, step)] * 2))
    for excluded_keys in ([None, 0, *range(0, 300 * step, 3 * step)], [None]):
        [key_set] = build_key_sets(
            materialize(create_df(spark, "wanted int", zip(excluded_keys))), "wanted"
        )
        unmatched_df = key_set.exclude(create_df(spark, "n int, k long", rows), "k")
        assert_rows(
            unmatched_df,
            [(n, key) for n, key in rows if key is None or key not in excluded_keys],
        )


def test_exclude_does_not_shuffle_definite_non_matches(spark, configure):
    configure(NO_BROADCAST_CONF)
    [key_set] = build_key_sets(materialize(spark.range(0, 50_000, 100)), "id")
    assert (
        2 * 500
        <= count_shuffled_rows(key_set.exclude(materialize(spark.range(50_000)), "id"))
        < 2_500
    )


@pytest.mark.parametrize("step", [20, 1_000], ids=["bitmap", "bloom"])
def test_large_key_set_leaves_no_subquery_or_broadcast_in_downstream_plan(spark, step):
    [key_set] = build_key_sets(materialize(spark.range(0, 300_000 * step, step)), "id")
    df = create_df(spark, "id long", zip([None, *range(3_000)]))
    matched_df = key_set.select(df, "id")
    unmatched_df = key_set.exclude(df, "id")
    for filtered_df in (matched_df, unmatched_df):
        plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search("subquery|broadcast", plan)
    assert_rows(matched_df, list(zip(range(0, 3_000, step))))
    assert_rows(unmatched_df, [(None,), *[(n,) for n in range(3_000) if n % step]])


def test_saturated_bloom_filter_is_skipped(spark, configure):
    configure(SATURATED_FILTER_CONF)
    filtered_df = filter_by_keys(
        spark.range(1_000), "id", materialize(spark.range(0, 1_000, 2)), "id"
    )
    assert (
        "subquery" not in filtered_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert filtered_df.count() == 500


@pytest.mark.parametrize("low", [-(2**63), -70, 2**63 - 200])
def test_bitmap_membership_is_exact(spark, low):
    keys = [low + offset for offset in (0, 1, 63, 64, 64, 127, 128, 199)]
    bitmap = KeyBitmap.of(
        create_df(spark, "k long", zip([None, *keys])), low, low + 199
    )
    probes = [None, -(2**63), 0, 2**63 - 1, *range(low, low + 200)]
    membership_df = create_df(spark, "k long", zip(probes)).select(
        "k", bitmap.holds(F.col("k"))
    )
    assert_rows(membership_df, [(value, value in keys) for value in probes])


def test_dense_keys_filter_without_shuffle(spark, configure):
    configure(NO_BROADCAST_CONF)
    keys_df = materialize(spark.range(5, 9_000, 10))
    df = materialize(spark.range(10_000))
    filtered_df = filter_by_keys(df.selectExpr("int(id) AS id"), "id", keys_df, "id")
    assert count_shuffled_rows(filtered_df) == 0
    assert_rows(filtered_df, keys_df)


def test_bitmap_requires_dense_integer_keys_within_size_limit(spark, configure):
    configure({FILTER_BYTES_SETTING: "100"})
    columns = (
        "id * 8 AS close",
        "id * 9 AS wide",
        "if(id % 99 = 0, 2 * id, NULL) AS sparse",
    )
    df = spark.range(100).selectExpr(
        *columns, "id / 2 AS broken", "bigint(NULL) AS missing"
    )
    key_sets = dict(zip(df.columns, build_key_sets(df, *df.columns)))
    assert [
        name for name, key_set in key_sets.items() if key_set.fits_bitmap(df, name)
    ] == ["close"]
    assert not key_sets["close"].fits_bitmap(df, "broken")


@pytest.mark.parametrize("room, by_bitmap", [(1 << 20, True), (1_000, False)])
def test_report_matches_sql_with_bitmap_and_bloom_filters(
    spark, data_root, configure, room, by_bitmap
):
    configure(NO_BROADCAST_CONF | {FILTER_BYTES_SETTING: str(room)})
    data_dir = data_root / "sf0.01"
    report_df = report_rows(open_tables(spark, data_dir), DEFAULT_REQUEST).select(
        *REPORT_COLUMNS
    )
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*scalar-subquery.*processo_id.*comp_valor_id", plan)
    assert ("getbit" in plan) == by_bitmap
    assert assert_matches_sql(report_df, data_dir, BILLING_REPORT)


def test_report_screening_counts_and_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.01"
    counts_df = materialize(report_screening(spark, data_dir))
    assert_matches_sql(counts_df.drop("past_filter"), data_dir, REPORT_ROWS_NEEDED)
    for row in counts_df.collect():
        assert (
            0 <= row.past_filter - row.needed < 0.02 * (row.in_key_range - row.needed)
        )
