"""Tests for the heavy-hitter sketch and the skew join built on it."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulbook.operators import combinations
from haulbook.operators.combinations import skew_join
from haulbook.operators.skew import (
    SALT_COLUMN,
    guaranteed_detection_share,
    find_heavy_hitters,
    with_salt,
)
from haulbook.plans.charges import leg_charge_proration
from haulbook.session import materialize
from tests.support import assert_rows, create_df, collect_tuples


@pytest.mark.parametrize("arrange", [sorted, list], ids=["clustered", "scattered"])
def test_small_sketch_finds_all_heavy_hitters(spark, arrange):
    rng, counters = random.Random(1), 192
    keys = arrange(int(rng.paretovariate(0.15)) % 2**60 for _ in range(60_000))
    df = create_df(spark, "k long", [(key,) for key in [*keys, *[None] * 30_000]])
    detected = {
        key: stats
        for key, *stats in collect_tuples(
            find_heavy_hitters(df, "k", counters=counters)
        )
    }
    counts = Counter(keys)
    error_bound = guaranteed_detection_share(counters) * len(keys)
    heavy_keys = [key for key, count in counts.items() if count >= error_bound]
    assert (
        len(heavy_keys) > 2
        and len(detected) < len(counts) / 10
        and None not in detected
    )
    assert all(detected[key][1] >= counts[key] / len(keys) for key in heavy_keys)
    assert all(
        abs(estimate - counts[key]) < error_bound
        for key, (estimate, _) in detected.items()
    )


def test_duplicate_rows_get_distinct_stable_salts(spark):
    materialized_df = materialize(
        spark.range(0, 50, 1, 1).select(F.lit("same").alias("v"))
    )
    for df in (
        materialized_df.filter("v <> ''"),
        materialized_df.repartition(1),
        materialized_df.join(materialized_df, "v"),
    ):
        salted_df = with_salt(df)
        assert (
            salted_df.columns == ["v", SALT_COLUMN]
            and salted_df.distinct().count() == df.count()
        )
        assert_rows(salted_df, salted_df)
    assert (
        with_salt(materialized_df.select("v")).inputFiles()
        == materialized_df.inputFiles()
    )


def test_skew_join_emits_each_matching_pair_once(spark, monkeypatch):
    monkeypatch.setattr(combinations, "TILE_ROWS", 3)
    sizes = {
        1: (70, 50),
        2: (900, 1),
        3: (2, 40),
        4: (1, 1),
        5: (9, 0),
        6: (8, 8),
        None: (9, 9),
    }
    left, right = (
        [(key, n % 4) for key, size in sizes.items() for n in range(size[side])]
        for side in (0, 1)
    )
    parents = {key: f"of {key}" for key in (1, 2, 3, 4, 5, 7)}
    joined_df = skew_join(
        create_df(spark, "k int, a int", left),
        create_df(spark, "k long, b int", right),
        "k",
        create_df(spark, "k long, name string", parents.items()),
    )
    expected = [
        (k, a, b, parents[k])
        for k, a in left
        for right_k, b in right
        if k == right_k and k in parents
    ]
    assert_rows(joined_df, expected)


def test_proration_scans_twice_and_shuffles_once(spark, data_root, monkeypatch):
    plans = []

    def materialize_spy(df, folder=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, folder)

    monkeypatch.setattr(combinations, "materialize", materialize_spy)
    materialize_spy(leg_charge_proration(spark, data_root / "sf0.01"))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    tables = ("processo", "processo_rodoviario", "processo_comp_valor_c")
    assert [sum(f"/{name}.parquet" in scan for scan in scans) for name in tables] == [
        1,
        2,
        2,
    ]
    assert plans[-1].count("Exchange hashpartitioning") == 3
