"""Tests for URL rules against hand-written cases, and host ranks against PageRank solutions."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import host_ranks, queries
from haulbook.llm.url_filter import PropagationConfig, filter_urls, rank_hosts
from haulbook.llm.urls import extract_linked_hosts
from haulbook.session import condense, generate_work_path
from tests.llm.corpus import SCHEMAS, with_conflicting_columns, write_corpus
from tests.support import assert_rows, create_df, collect_tuples

RULES_SCHEMA = "verdict string, host string, path string"

# Maps each URL to its expected (host, path, rule, verdict).
EXPECTED_VERDICTS = {
    "https://A.Example.ORG/es/1?x=/y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "x://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
    "http://Écom/de/": ("Écom", "/de/", None, "allow"),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://casino.example.com/a\nb": ("casino.example.com", "/a\nb", None, "block"),
    "http://roads.example.net/": ("roads.example.net", "/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def page(host, *targets):
    return f"http://{host}/", "".join(
        f"<a href='//{target}/x'>more</a>" for target in targets
    )


def test_applies_configured_url_rules(spark, tmp_path):
    rows = [
        *enumerate(EXPECTED_VERDICTS),
        (None, None),
        *[(1, "http://example.org/en/2")] * 2,
    ]
    result_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=rows))
    assert_rows(
        result_df.drop("trust", "distrust"),
        [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows],
    )


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    verdict_by_page = {
        page("good", "friend"): "allow",
        page("friend", "bad"): "allow",
        page("bad", "victim"): "block",
        page("tout", "bad", "tout"): "block",
        page("feeder", "tout", "good"): "block",
        page("victim"): "allow",
        page("tied"): "block",
    }
    rules = [("allow", "GOOD", None), ("block", "bad", "/"), ("allow", "tied", "/")]
    rules += [("block", "tied", "/"), ("block", None, "/"), (None, "victim", "/")]
    pages_df = create_df(
        spark, SCHEMAS["pages"], [(n, *row) for n, row in enumerate(verdict_by_page)]
    )
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "verdict"),
        create_df(spark, RULES_SCHEMA, rules),
    )
    assert_rows(
        verdicts_df.select("page_id", "verdict"),
        list(enumerate(verdict_by_page.values())),
    )


def test_distrust_propagates_through_large_link_farm_to_hub(spark):
    farm_hosts = [f"farm{n}" for n in range(1_200)]
    pages = [
        page("hub", *farm_hosts),
        page("bad"),
        *(page(host, "bad") for host in farm_hosts),
    ]
    pages_df = create_df(
        spark, SCHEMAS["pages"], [(n, *row) for n, row in enumerate(pages)]
    )
    verdicts_df = filter_urls(
        pages_df, create_df(spark, RULES_SCHEMA, [("block", "bad", "/")])
    )
    hub = verdicts_df.filter("host = 'hub'").first()
    assert (hub.verdict, hub.distrust) == ("block", pytest.approx(0.85**2))


def test_ranks_match_exact_pagerank_solution(spark):
    rng = random.Random(4)
    links = [(rng.randrange(15), rng.choice([0, rng.randrange(20)])) for _ in range(70)]
    weights = np.zeros((20, 20))
    for source, target in links:
        weights[source, target] += source != target

    def solve_pagerank(adjacency, seeds):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(
            np.eye(20) - 0.5 * transition_matrix.T, np.eye(20)[seeds].sum(axis=0)
        )

    ranks_df = rank_hosts(
        create_df(
            spark,
            "source string, target string",
            [tuple(map(str, link)) for link in links],
        ),
        create_df(
            spark,
            "host string, trusted boolean",
            [("1", True), ("2", True), ("0", False)],
        ),
        PropagationConfig(damping=0.5, tolerance=1e-4),
    )
    actual = np.zeros((2, 20))
    for host, *scores in collect_tuples(ranks_df):
        actual[:, int(host)] = scores
    expected = np.stack(
        [solve_pagerank(weights, [1, 2]), solve_pagerank(weights.T, [0])]
    )
    assert actual == pytest.approx(expected, abs=5e-4)


def test_large_cyclic_graph_converges_in_few_iterations(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    num_hosts, rng = 100_000, np.random.default_rng(1)
    sources = np.repeat(np.arange(num_hosts), 6)
    targets = np.where(
        np.arange(len(sources)) % 3, rng.integers(num_hosts, size=len(sources)), 0
    )
    sources, targets = sources[sources != targets], targets[sources != targets]
    seeds = np.arange(1, 2_001)

    def run_power_iteration(src, dst, seed_hosts):
        seed_ranks = np.bincount(seed_hosts, minlength=num_hosts)
        out_degrees = np.bincount(src, minlength=num_hosts)
        ranks = seed_ranks
        for _ in range(150):
            ranks = seed_ranks + 0.85 * np.bincount(
                dst, ranks[src] / out_degrees[src], num_hosts
            )
        return ranks

    work_dir = Path(generate_work_path(spark, "any").removeprefix("file:")).parent
    iteration_stats = []

    def condense_spy(df, folder=None):
        plan = df._jdf.queryExecution().executedPlan().toString()
        if "Bucketed: true" in plan:
            num_shuffles = plan.count("Exchange hashpartitioning")
            iteration_stats.append((num_shuffles, len(list(work_dir.glob("wave-*")))))
        return condense(df, folder)

    monkeypatch.setattr(host_ranks, "condense", condense_spy)
    monkeypatch.setattr(host_ranks, "ROWS_PER_LANE", 10_000)
    links_table = pa.table(
        {"source": sources.astype(str), "target": targets.astype(str)}
    )
    seeds_table = pa.table({"host": seeds.astype(str), "trusted": seeds % 2 == 0})
    ranks = rank_hosts(
        spark.createDataFrame(links_table), spark.createDataFrame(seeds_table)
    ).toArrow()
    actual = np.zeros((2, num_hosts))
    actual[:, ranks["host"].cast("int64").to_numpy()] = (
        ranks["trust"],
        ranks["distrust"],
    )
    expected = [
        run_power_iteration(sources, targets, seeds[1::2]),
        run_power_iteration(targets, sources, seeds[::2]),
    ]
    assert np.abs(actual - expected).sum(axis=1).max() < 1e-3
    # Unaccelerated summation takes 96 iterations. Each iteration should shuffle twice (ranks to
    # and from the edges) and find exactly one intermediate table on disk.
    assert 5 < len(iteration_stats) < 96 / 2 and set(iteration_stats) == {(2, 1)}


def test_verdicts_at_threshold_boundaries(spark):
    pages = [
        page("bad"),
        page("tout", "bad"),
        page("good", "both"),
        page("both", "worse"),
    ]
    pages += [page("worse")]
    rules_df = create_df(
        spark, RULES_SCHEMA, [("block", "bad"), ("block", "worse"), ("allow", "good")]
    )
    pages_df = create_df(
        spark, SCHEMAS["pages"], [(n, *row) for n, row in enumerate(pages)]
    )
    verdicts_df = filter_urls(
        pages_df, rules_df, PropagationConfig(damping=0.5, min_distrust=0.5)
    )
    assert_rows(
        verdicts_df.filter("rule IS NULL").select(
            "host", "trust", "distrust", "verdict"
        ),
        [("tout", 0.0, 0.5, "block"), ("both", 0.5, 0.5, "allow")],
    )


def test_extracts_distinct_hosts_from_followable_links(spark):
    html = (
        '<A class=x\nHREF = "HTTPS://One.example/p"><a href=//two.example?q><a href="/local">'
        '<!-- <a href="//comment.example"> --><script>"<a href=//script.example>"</script>'
        '<a href="//paid.example" rel="nofollow"><link href="//style.example">'
        + "<a " * 100_000
        + '<a href="http://one.example"><a href="//last.example">'
    )
    pages_df = create_df(spark, "html string", [(html,), (None,)])
    expected_hosts = ("one.example", "two.example", "last.example")
    assert_rows(
        pages_df.select(extract_linked_hosts("html")), [(expected_hosts,), ((),)]
    )
