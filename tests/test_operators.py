"""Test the distributed operators against brute-force results, forcing multiple tasks."""

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from haulbook.operators.combinations import combinations
from haulbook.operators.graph import connected_components, add_hops_from_origin
from haulbook.operators.intervals import (
    fill_gaps,
    merge_periods,
    merge_sessions,
    build_session_fragments,
)
from haulbook.operators.joins import join_children, join_effective_periods, lookup
from haulbook.operators.ordered import (
    exact_quantiles,
    with_preceding_aggregates,
    with_row_number,
)
from haulbook.operators.rows import first_per_key, repeat_rows
from tests.support import assert_rows, create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def grouped_values():
    """Return (group, position, value) rows with a skewed group, a null group and null values."""
    rng = random.Random(3)
    groups = ["large"] * 6 + ["a", "b", None]
    return [
        (rng.choice(groups), n, rng.choice([None, *range(-5, 30)])) for n in range(300)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = create_df(
        spark,
        "k bigint, n int",
        [(k, n) for n, k in enumerate([1, 1, 2, 3, None, None])],
    )
    lookup_df = create_df(
        spark, "k bigint, v string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    assert_rows(
        lookup(df, lookup_df, "k", how, spread_by="n"), df.join(lookup_df, "k", how)
    )


def test_lookup_joins_int_and_bigint_keys(spark):
    df = create_df(spark, "k int", [(1,), (2,)])
    lookup_df = create_df(spark, "k bigint, v int", [(1, 5)])
    assert_rows(lookup(df, lookup_df, "k"), [(1, 5), (2, None)])


def test_join_children_keeps_duplicates_and_unmatched_parents(spark):
    parents_df = create_df(spark, "k bigint, p string", [(1, "x"), (2, "y")])
    children_df = create_df(
        spark, "k bigint, c int", [(1, 5), (1, 5), (1, None), (3, 7), (None, 8)]
    )
    assert_rows(
        join_children(parents_df, children_df, "k"),
        [(1, 5, "x"), (1, 5, "x"), (1, None, "x"), (2, None, "y")],
    )


def test_first_per_key_keeps_null_first_value(spark):
    df = create_df(
        spark, "k int, n int, v string", [(1, 2, "later"), (1, 1, None), (None, 3, "z")]
    )
    assert_rows(first_per_key(df, ["k"], "n"), [(1, 1, None), (None, 3, "z")])


def test_repeat_rows_distributes_output_across_partitions(spark):
    df = create_df(
        spark, "k string, n bigint", [("one", 1), ("piece", 1024), ("many", 50_001)]
    )
    repeated_rows = collect_tuples(
        repeat_rows(df, "n").withColumn("task", F.spark_partition_id())
    )
    assert Counter(key for key, _ in repeated_rows) == {
        "one": 1,
        "piece": 1024,
        "many": 50_001,
    }
    assert (
        max(Counter(partition_id for _, partition_id in repeated_rows).values())
        < 15_000
    )


@pytest.mark.parametrize("unsplit", [1, 1024])
def test_combinations_match_cartesian_product(spark, unsplit):
    axes_by_key = {
        1: [list(range(40)), [None, *range(9)], [1, 2, 3, 4, 5]],
        2: [[7], [], [None]],
        3: [[], [], []],
        4: [[], list(range(30)), [1, 2]],
    }
    items = [
        (k, axis, v)
        for k, axes in axes_by_key.items()
        for axis, values in enumerate(axes)
        for v in values
    ]
    parents_df = create_df(spark, "k bigint", [(key,) for key in axes_by_key])
    combinations_df = combinations(
        parents_df,
        create_df(spark, "k bigint, axis int, v int", items),
        "k",
        "xyz",
        unsplit,
    )
    rows = collect_tuples(
        combinations_df.select(
            "k", *[F.col(f"{a}.v").alias(a) for a in "xyz"], F.spark_partition_id()
        )
    )
    assert Counter(row[:4] for row in rows) == Counter(
        (key, *combination)
        for key, axes in axes_by_key.items()
        for combination in itertools.product(*[axis or [None] for axis in axes])
    )
    assert max(Counter(row[4] for row in rows).values()) < len(rows) / 3


def test_row_numbers_continue_across_partitions(spark, grouped_values):
    df = create_df(spark, "g string, n int, v int", grouped_values)
    assert_rows(
        with_row_number(df, [F.desc("n")], "place", by=["g"]),
        [
            (
                g,
                n,
                v,
                sum(
                    other_g == g and other_n >= n
                    for other_g, other_n, _ in grouped_values
                ),
            )
            for g, n, v in grouped_values
        ],
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_preceding_aggregates_span_partitions(spark, grouped_values, by):
    df = create_df(spark, "g string, n int, v int", grouped_values)
    expected = []
    for group, position, value in grouped_values:
        preceding = [v for g, _, v in grouped_values[:position] if not by or g == group]
        preceding = [v for v in preceding if v is not None]
        expected.append(
            (group, position, value, sum(preceding), max(preceding, default=None))
        )
    assert_rows(
        with_preceding_aggregates(df, ["n"], by, sums={"s": "v"}, maxima={"m": "v"}),
        expected,
    )


def test_exact_quantiles(spark, grouped_values):
    quantiles = {"median": Fraction(1, 2), "high": Fraction(19, 20)}
    expected = []
    for group in {row[0] for row in grouped_values}:
        values = sorted(v for g, _, v in grouped_values if g == group and v is not None)
        quantile_values = [
            values[math.ceil(q * len(values)) - 1] for q in quantiles.values()
        ]
        expected.append((group, len(values), *quantile_values))
    df = create_df(spark, "g string, n int, v int", grouped_values)
    assert_rows(exact_quantiles(df, "v", ["g"], quantiles), expected)


def test_filled_and_merged_periods_match_each_day_once(spark):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(20)]
    periods = [
        (
            rng.randrange(5),
            rng.choice(["x", "y", None]),
            *rng.choices([None, *days[2:-2]], k=2),
        )
        for _ in range(25)
    ]
    periods_df = create_df(
        spark, "k int, v string, dt_inicio date, dt_final date", periods
    )
    keys_df = create_df(spark, "k int", [(key,) for key in range(6)])
    filled_df = fill_gaps(keys_df, periods_df, "k", "v", "dt_inicio", "dt_final")
    merged_df = merge_periods(filled_df, ["k", "v"], "dt_inicio", "dt_final")
    probes = list(itertools.product(range(6), days))

    def get_effective_values(key, day):
        return {
            v
            for k, v, start, end in periods
            if k == key and start and start <= day <= (end or day)
        }

    assert_rows(
        join_effective_periods(
            create_df(spark, "k int, day date", probes), merged_df, "k"
        ).select("k", "day", "v"),
        [
            (key, day, value)
            for key, day in probes
            for value in get_effective_values(key, day) or {None}
        ],
    )


def test_session_splits_when_gap_is_exceeded_by_one_microsecond(spark):
    gap = timedelta(hours=72)
    start = datetime(2024, 1, 1, 5)
    timestamps = [
        start,
        start,
        start + gap,
        start + 2 * gap + timedelta(microseconds=1),
    ]
    events_df = create_df(
        spark, "k string, t timestamp_ntz", [("a", ts) for ts in timestamps]
    )
    assert_rows(
        merge_sessions(build_session_fragments(events_df, ["k"], "t", gap), ["k"], gap),
        [("a", start, timestamps[2], 3), ("a", timestamps[3], timestamps[3], 1)],
    )


def build_edge_case_graph():
    """Return edges for a long shuffled chain, a star with a tail, a ring with chords and a clique.

    Also includes a reciprocal edge between very large IDs, a self-loop and a null endpoint.
    """
    chain = random.Random(7).sample(range(100, 160), 60)
    return [
        *zip(chain, chain[1:]),
        *[(250, leaf) for leaf in range(200, 240)],
        *[(239, 260), (260, 261)],
        *[(300 + n, 300 + (n + step) % 12) for n in range(12) for step in (1, 2)],
        *itertools.combinations(range(400, 405), 2),
        *[(2**62 + 1, 2**62 + 2), (2**62 + 2, 2**62 + 1), (9, 9), (8, None)],
    ]


def reference_origins_and_hops(edges):
    directed_edges = [
        edge for a, b in edges if b is not None and a != b for edge in ((a, b), (b, a))
    ]
    labels = {node: (node, 0) for node, _ in directed_edges}
    for _ in labels:
        for node, neighbor in directed_edges:
            labels[node] = min(
                labels[node], (labels[neighbor][0], labels[neighbor][1] + 1)
            )
    return [(node, *origin_and_hops) for node, origin_and_hops in labels.items()]


def mesh(size):
    cells = list(itertools.product(range(size), repeat=2))
    horizontal_edges = [
        (size * x + y, size * x + y + 1) for x, y in cells if y + 1 < size
    ]
    return horizontal_edges + [
        (size * x + y, size * (x + 1) + y) for x, y in cells if x + 1 < size
    ]


GRAPHS = {
    "mixed": build_edge_case_graph(),
    "long chain": list(itertools.pairwise(range(300))),
    "star": [(500, leaf) for leaf in range(400)],
    "mesh": mesh(6),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_and_hop_counts(spark, shape):
    expected = reference_origins_and_hops(GRAPHS[shape])
    edges_df = create_df(spark, "a bigint, b bigint", GRAPHS[shape])
    components_df = connected_components(edges_df)
    assert_rows(components_df, [row[:2] for row in expected])
    assert_rows(add_hops_from_origin(edges_df, components_df), expected)
