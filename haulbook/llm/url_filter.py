"""URL allow/block filtering by rules, falling back to link-based host ranks when no rule matches.

Trust propagates from trusted seeds along links (Gyöngyi et al., "Combating web spam with
TrustRank", 2004). Distrust propagates backwards from blocked seeds to the hosts that link to them
(Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.expressions import lower_ascii
from haulbook.llm.host_ranks import propagate_ranks
from haulbook.llm.urls import extract_host, extract_linked_hosts, extract_path
from haulbook.operators.joins import lookup
from haulbook.session import condense, materialize
from haulbook.sources.storage import scratch_folder

ALLOW, BLOCK = "allow", "block"

# A host becomes a blocked seed if its name contains one of these as a whole word.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class PropagationConfig:
    """Rank propagation parameters and the thresholds for blocking a host.

    Each seed starts with rank 1 regardless of graph size, so the thresholds need no scaling.
    Propagation stops once the total remaining gain across all hosts is below ``tolerance`` for
    both ranks. A host is blocked if its distrust is at least ``min_distrust`` and exceeds
    ``distrust_share`` of its combined trust and distrust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05
    distrust_share: float = 0.5

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance positive"
            )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Classify each page by ``rules`` (``verdict``, ``host``, ``path``), falling back to host rank.

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The
    longest match wins, and blocking rules win ties. A host is a seed if rules assign the same
    verdict to a majority of its pages. It is also a blocked seed if its name contains one of
    ``blocked_words``.

    Returns one row per input row with its key, ``host``, ``path``, ``rule``, ``verdict``, ``trust``
    and ``distrust``. A null or malformed URL has an empty host and is allowed, as is any host that
    is unreachable from the seeds. Null HTML has no links. Rules with a missing host or an unknown
    verdict are ignored, and a null rule path matches every page. URLs and pages are never
    truncated. The ``min_distrust`` threshold is inclusive and ``distrust_share`` is exclusive.
    Duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    with scratch_folder(pages.sparkSession, "urls") as scratch_dir:
        parsed = pages.select(
            F.col(key).alias("id"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            extract_linked_hosts(html).alias("targets"),
        )
        parsed = materialize(parsed, scratch_dir)
        matches = _match_longest_rules(parsed.select("host", "path").distinct(), rules)
        labeled = condense(
            lookup(parsed.drop("targets"), matches, ["host", "path"]), scratch_dir
        )

        links = parsed.select(
            F.col("host").alias("source"), F.explode("targets").alias("target")
        )
        ranks = rank_hosts(
            links, _select_seed_hosts(labeled, blocked_words), config, scratch_dir
        )
        ranked = lookup(labeled, ranks, "host").fillna(0.0, ["trust", "distrust"])
        trust = F.col("trust")
        distrust = F.col("distrust")
        is_spam = (distrust >= config.min_distrust) & (
            distrust > config.distrust_share * (trust + distrust)
        )
        verdict = F.coalesce("verdict", F.when(is_spam, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        )
        columns = (
            F.col("id").alias(key),
            "host",
            "path",
            "rule",
            verdict,
            trust,
            distrust,
        )
        return condense(ranked.select(*columns))


def rank_hosts(
    links: DataFrame,
    seeds: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    folder: str | None = None,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds``.

    ``links`` has ``source`` and ``target`` columns, and duplicate links add weight. ``seeds`` has
    ``host`` and ``trusted`` columns. The result is materialized, under ``folder`` if given.
    """
    return propagate_ranks(links, seeds, config.damping, config.tolerance, folder)


def _select_seed_hosts(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return (2 * F.count_if(F.col("verdict") == verdict) > F.count("*")).alias(
            verdict
        )

    hosts = (
        pages.filter(F.col("host") != "")
        .groupBy("host")
        .agg(is_majority(ALLOW), is_majority(BLOCK))
    )
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    is_blocked = F.col(BLOCK) | F.arrays_overlap(F.split("host", "[^a-z]+"), blocklist)
    return hosts.filter(is_blocked | F.col(ALLOW)).select(
        "host", (~is_blocked).alias("trusted")
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each matched host and path.

    Each URL is joined only on its own domain suffixes and on the path prefix lengths used by those
    domains' rules, so the cost per URL does not grow with the number of rules.
    """
    rules = rules.select(
        "verdict",
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != "")
    ).distinct()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()

    domains = F.array(
        *[F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)]
    )
    candidates = urls.withColumn("domain", F.explode(F.array_distinct(domains)))
    candidates = lookup(
        candidates,
        prefix_lengths,
        "domain",
        "inner",
        where=F.col("length") <= F.length("path"),
    )
    candidates = candidates.withColumn("prefix", F.left("path", "length"))
    rule = F.concat("domain", "prefix")
    longest_rule = F.max(
        F.struct(F.length(rule).alias("size"), "verdict", rule.alias("rule"))
    )
    matches = lookup(candidates, rules, ["domain", "prefix"], "inner")
    best_matches = matches.groupBy("host", "path").agg(longest_rule.alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")
