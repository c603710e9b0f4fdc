"""An exact Jaccard self-join on word shingles, using a token-group matrix.

The method follows Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021:

1. Identical sets are deduplicated into one node, and similar nodes are grouped by MinHash.
2. The matrix records which groups contain each token. A query's overlap with a group's token union
   is an upper bound on its overlap with every member.
3. Groups whose bound is too low are pruned, and the members of the rest are compared exactly.

The bound is applied twice. Across the cluster, the matrix indexes only each set's *prefix*, its
first tokens in rarest-first order. The prefix is long enough that two similar sets must share
several prefix tokens. Within a task, a block's full token union gives the final bound. Poor
grouping increases the runtime but cannot cause false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.batches import to_list_array, iter_slices, map_text_batches
from haulbook.llm.expressions import fingerprint, to_valid_text
from haulbook.llm.links import assign_components, compare_in_tiles, assign_blocks
from haulbook.llm.shingles import (
    find_common_shingles,
    compute_shingle_sets,
    build_tier_lookup,
)
from haulbook.operators.bloom import BloomFilter
from haulbook.operators.combinations import skew_join
from haulbook.operators.joins import broadcast_if_small, lookup, semi_join
from haulbook.session import condense, materialize
from haulbook.sources.storage import scratch_folder

# The target number of tokens per block, and the cap on the average number of sets per block.
BLOCK_TOKENS = 1 << 16
BLOCK_SETS = 256


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Shingles are compared by 64-bit hash. The threshold is checked with integer arithmetic, so a
    pair exactly at the threshold matches. Returns one row per input row, with its key and:

    - ``n_shingles``, and ``n_links``, the number of other rows that it matches directly;
    - ``component_id``, the lowest key in its connected component, including its own;
    - ``fingerprint``, a hash of its key and text, and ``representative``, which is true for the
      first fingerprint of each cluster in key order.

    A text that is null or has no words matches nothing and is its own representative. Duplicate
    rows match each other. A row with a null key matches like any other, but its key never
    identifies a cluster. Long texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < min_jaccard <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    df = documents.select(
        F.col(key).alias("id"),
        to_valid_text(text).alias("text"),
        fingerprint(key, text).alias("source"),
    )
    with scratch_folder(documents.sparkSession, "jaccard") as scratch:
        profiles = materialize(_build_set_profiles(df, width, min_jaccard), scratch)
        nodes = condense(_deduplicate_sets(profiles), scratch)
        postings = _build_shared_postings(profiles, nodes, min_jaccard, scratch)
        candidates = _find_candidate_groups(postings, min_jaccard, scratch)
        blocked_nodes = _join_texts(
            _assign_node_blocks(nodes, candidates, scratch), nodes, df, scratch
        )
        matches = compare_in_tiles(
            blocked_nodes,
            lambda block: _build_block_matcher(block, min_jaccard),
            lambda batch: _add_shingle_sets(batch, width),
        )
        clusters = assign_components(nodes, condense(matches, scratch), scratch)
        return condense(
            _join_clusters_to_rows(profiles, condense(clusters, scratch), key)
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with the lowest key, from each cluster found by :func:`cluster_by_jaccard`.

    All columns are preserved. Rows without words are not clustered, so all of them are kept.
    """
    clusters = cluster_by_jaccard(documents, width, threshold, key=key, text=text)
    match_counts = (
        clusters.filter(F.col("n_links") > 0)
        .groupBy("fingerprint", "representative")
        .count()
    )
    duplicates = condense(
        match_counts.filter(~F.col("representative") | (F.col("count") > 1))
    )
    fingerprint_col = fingerprint(key, text).alias("fingerprint")
    fingerprinted = documents.select(F.struct("*").alias("row"), fingerprint_col)
    unique_df = fingerprinted.join(
        broadcast_if_small(duplicates), "fingerprint", "anti"
    )
    repeated_representatives = broadcast_if_small(duplicates.filter("representative"))
    repeated_df = fingerprinted.join(repeated_representatives, "fingerprint", "semi")
    return unique_df.unionByName(repeated_df.dropDuplicates(["fingerprint"])).select(
        "row.*"
    )


def _build_set_profiles(df: DataFrame, width: int, min_jaccard: Fraction) -> DataFrame:
    """Compute each row's ``digest``, ``size``, ``group``, ``need`` and prefix tokens.

    The prefix is split into ``rare`` and ``common`` tokens. At most ``size - min_overlap`` of a
    set's tokens are missing from any match. So in a prefix of ``size - min_overlap + need`` tokens,
    at least ``need`` are also in the prefix of every matching set of equal or greater size.
    """
    common_shingles = df.sparkSession.sparkContext.broadcast(
        find_common_shingles(df, "text", width)
    )

    def make_batch_fn():
        lookup_tiers = build_tier_lookup(*common_shingles.value)

        def profile_batch(texts: pa.Array) -> list:
            shingles, sizes = compute_shingle_sets(texts, width)
            min_overlaps = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
            required_hits = np.minimum(min_overlaps, 2 + sizes // 32)
            prefix_lengths = sizes - min_overlaps + required_hits
            offsets = np.cumsum(sizes)[:-1]
            sets = np.split(shingles, offsets)
            tiers = np.split(lookup_tiers(shingles), offsets)
            groups, *prefix_parts = zip(
                *map(_select_group_and_prefix, sets, tiers, prefix_lengths)
            )
            digests = [
                xxhash.xxh3_128_digest(tokens) if len(tokens) else None
                for tokens in sets
            ]
            prefix_arrays = [
                to_list_array(np.concatenate(part), list(map(len, part)))
                for part in prefix_parts
            ]
            return [
                pa.array(digests, pa.binary()),
                sizes,
                required_hits,
                np.array(groups),
                *prefix_arrays,
            ]

        return profile_batch

    fields = "digest binary, size long, need long, group long, rare array<long>, common array<long>"
    profiles = map_text_batches(df, "text", make_batch_fn, fields).drop("text")
    return profiles.withColumn("node", F.monotonically_increasing_id())


def _select_group_and_prefix(
    tokens: np.ndarray, tiers: np.ndarray, length: int
) -> tuple:
    """Return a set's group and its rare and common prefix tokens.

    The group is the minimum hash in the set's median tier, which small edits rarely change.
    """
    if not len(tokens):
        return 0, tokens, tokens
    order = tiers.argsort(kind="stable")
    in_median_tier = tiers == tiers[order[len(order) // 2]]
    prefix = tokens[order[:length]]
    num_rare = len(tiers) - np.count_nonzero(tiers)
    return tokens[in_median_tier.argmax()], prefix[:num_rare], prefix[num_rare:]


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty set, using the node ID of its first row."""
    return (
        profiles.filter(F.col("size") > 0)
        .groupBy("digest", "size", "need", "group")
        .agg(
            F.min(F.struct("node", "source")).alias("first"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
        .select("*", "first.*")
        .drop("first")
    )


def _build_shared_postings(
    profiles: DataFrame, nodes: DataFrame, min_jaccard: Fraction, folder: str
) -> DataFrame:
    """Return a posting per shared prefix ``token``, for the few sets that have enough such tokens.

    Common tokens are assumed to be shared, so only rare ones are counted. Few rare tokens recur,
    and a Bloom filter prunes the rest before the join back to their sets.
    """
    prefixes = profiles.join(broadcast_if_small(nodes.select("node")), "node", "semi")
    rare, common = (
        prefixes.select("node", F.explode(n).alias("token")) for n in ("rare", "common")
    )
    recurring = condense(
        rare.groupBy("token").count().filter("count > 1").select("token"), folder
    )
    might_recur = BloomFilter.of(recurring, recurring.count(), folder=folder).may_hold(
        F.col("token")
    )
    shared = semi_join(
        rare.filter(might_recur), recurring.hint("merge"), "token"
    ).union(common)
    tokens_by_node = shared.groupBy("node").agg(F.collect_list("token").alias("tokens"))
    # The smallest set that can match has a ``need`` of at least the threshold times this set's.
    has_enough_tokens = F.size("tokens") >= F.floor(
        F.col("need") * min_jaccard.numerator / min_jaccard.denominator
    )
    candidates = tokens_by_node.join(
        nodes.select("node", "group", "size", "need"), "node"
    ).filter(has_enough_tokens)
    return (
        condense(candidates, folder)
        .withColumn("token", F.explode("tokens"))
        .drop("tokens")
    )


def _find_candidate_groups(
    postings: DataFrame, min_jaccard: Fraction, folder: str
) -> DataFrame:
    """Pair each ``node`` with every other ``group`` that may hold a match of its size or larger."""
    matrix = postings.groupBy("token", F.col("group").alias("target")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    matrix = condense(matrix, folder)
    group_counts = (
        matrix.groupBy("token")
        .agg(F.count("*").alias("groups"))
        .filter(F.col("groups") > 1)
    )

    # Assume half of the required tokens match, so a query can skip its longest posting lists.
    assumed_hits = F.floor(F.col("need") / 2)
    node_window = Window.partitionBy("node")
    probes = (
        lookup(postings, group_counts, "token", "inner")
        .withColumn(
            "turn", F.row_number().over(node_window.orderBy(F.desc("groups"), "token"))
        )
        .withColumn("shared", F.count("*").over(node_window))
        .filter((F.col("shared") >= F.col("need")) & (F.col("turn") > assumed_hits))
        .select(*postings.columns)
    )
    is_candidate = (
        (F.col("target") != F.col("group"))
        & (F.col("largest") >= F.col("size"))
        & (
            F.col("smallest") * min_jaccard.numerator
            <= F.col("size") * min_jaccard.denominator
        )
    )
    hits = skew_join(condense(probes, folder), matrix, "token", folder=folder).filter(
        is_candidate
    )
    hit_counts = hits.groupBy("node", "size", "need", "target").count()
    candidates = hit_counts.filter(F.col("count") + assumed_hits >= F.col("need"))
    return candidates.select(F.col("target").alias("group"), "node", "size")


def _assign_node_blocks(
    nodes: DataFrame, candidates: DataFrame, folder: str
) -> DataFrame:
    members = nodes.select(*candidates.columns, F.lit(True).alias("member"))
    weight = F.least(
        F.greatest("size", F.lit(BLOCK_TOKENS // BLOCK_SETS)), F.lit(BLOCK_TOKENS)
    )
    group_nodes = members.union(
        candidates.withColumn("member", F.lit(False))
    ).withColumn("weight", weight)
    return assign_blocks(condense(group_nodes, folder), BLOCK_TOKENS)


def _join_texts(
    assignments: DataFrame, nodes: DataFrame, df: DataFrame, folder: str
) -> DataFrame:
    """Join each assigned node to its ``text``, which is half the shuffle size of its shingle set."""
    assigned_nodes = condense(
        assignments.join(nodes.select("node", "copies", "source"), "node"), folder
    )
    return (
        df.join(broadcast_if_small(assigned_nodes), "source")
        .drop("id", "source")
        .distinct()
    )


def _add_shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    remaining = batch.drop_columns("text")
    for texts in iter_slices(batch["text"]):
        yield remaining[: len(texts)].append_column(
            "tokens", to_list_array(*compute_shingle_sets(texts, width))
        )
        remaining = remaining[len(texts) :]


def _build_block_matcher(
    members: Sequence, min_jaccard: Fraction
) -> Callable[[Sequence, bool], np.ndarray]:
    """Index a block by its token union. Only the smaller set reports a cross-group match."""
    nodes = np.array([member.node for member in members])
    sizes = np.array([len(member.tokens) for member in members])
    token_union, token_indices = np.unique(
        np.concatenate([m.tokens for m in members]), return_inverse=True
    )
    incidence = np.zeros((len(token_union), len(members)), bool)
    incidence[token_indices, np.repeat(np.arange(len(members)), sizes)] = True

    def match_queries(queries: Sequence, is_cross_group: bool) -> np.ndarray:
        matches = np.zeros((len(queries), len(members)), bool)
        for row, query in enumerate(queries):
            size = len(query.tokens)
            indices = np.searchsorted(token_union, query.tokens) % len(token_union)
            indices = indices[token_union[indices] == query.tokens]
            if len(indices) * min_jaccard.denominator >= size * min_jaccard.numerator:
                overlaps = incidence[indices].sum(axis=0)
                union_sizes = size + sizes - overlaps
                matches[row] = (
                    overlaps * min_jaccard.denominator
                    >= union_sizes * min_jaccard.numerator
                )
                if is_cross_group:
                    matches[row] &= np.where(
                        sizes == size, nodes > query.node, sizes > size
                    )
        return matches

    return match_queries


def _join_clusters_to_rows(
    profiles: DataFrame, clusters: DataFrame, key: str
) -> DataFrame:
    clusters_by_digest = clusters.select("digest", "origin", "n_links", "component_id")
    df = profiles.select("id", "source", "size", "digest", "node")
    df = lookup(df, clusters_by_digest, "digest", spread_by="node")
    min_key_rows = df.filter(
        (F.col("n_links") > 0) & F.col("id").eqNullSafe(F.col("component_id"))
    )
    representatives = min_key_rows.groupBy("origin").agg(F.min("source").alias("first"))
    return lookup(df, representatives, "origin", spread_by="node").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("source").alias("fingerprint"),
        (F.col("source") == F.coalesce("first", "source")).alias("representative"),
    )
