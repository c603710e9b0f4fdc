"""Text scoring with a context-mixing model and an add-one smoothed unigram baseline."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import (
    count_keys,
    hash_words,
    build_frequency_filter,
    to_list_array,
    map_text_batches,
)
from haulbook.llm.context_mixing import MixingModel, extract_events, train_mixing_model
from haulbook.operators.joins import lookup
from haulbook.session import materialize
from haulbook.sources.storage import scratch_folder

MAX_BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_EVENTS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The mixing model and the materialized ``count`` of each token by its 64-bit hash, ``key``."""

    mixing: MixingModel
    tokens: DataFrame
    total: int
    distinct: int


def train_language_model(df: DataFrame, text: str = "text") -> LanguageModel:
    """Train on the full text of every row, including duplicates. Null texts are treated as empty.

    A text's tokens are its ASCII-lowercased words, followed by one end-of-text token.
    """
    token_counts = materialize(
        count_keys(df, text, lambda texts: _hash_tokens(texts)[0])
    )
    total, vocab_size = token_counts.agg(F.sum("count"), F.count("*")).first()
    return LanguageModel(
        train_mixing_model(df, text), token_counts, total or 0, vocab_size
    )


def score_texts(
    df: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    text: str = "text",
    frequent_words: int = MAX_BROADCAST_WORDS,
    frequent_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Score each text. Returns one row per input row, with its key and:

    - ``score``, the mixing model's log10 probability, and ``bits_per_byte``;
    - ``base_score``, the unigram log10 probability, with ``n_tokens`` and ``n_known``, the number
      of those tokens seen in training.

    The counts of up to ``frequent_words`` common tokens are broadcast to avoid hot keys, and all
    rarer tokens are looked up with a join. The same applies to the costs of up to
    ``frequent_events`` mixing model events. A null or empty text consists of only the end-of-text
    token, and long texts are never truncated. Rows with null or duplicate keys are scored
    independently, other columns are ignored, and empty input returns no rows.
    """
    log_denominator = math.log10(model.total + model.distinct + 1)
    with scratch_folder(df.sparkSession, "scores") as scratch:
        texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
        scored = _score_map_side(texts, model, frequent_words, frequent_events).drop(
            "text"
        )
        scored = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()), scratch
        )

        rare_tokens = scored.select("row", F.explode("rare").alias("key"))
        # Sum as decimals so the result does not depend on the row order of the join output.
        log_count = F.log10(F.col("count") + 1).cast("decimal(18,15)")
        rare_token_sums = (
            lookup(rare_tokens, model.tokens, "key", "inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(log_count).cast("double").alias("rare_gain"),
            )
        )
        rare_events = scored.select("row", F.explode("rare_events").alias("key"))
        costs = materialize(model.mixing.costs(rare_events), scratch)
        rare_event_sums = (
            lookup(rare_events, costs, "key")
            .groupBy("row")
            .agg(
                F.sum(F.col("cost").cast("decimal(18,14)"))
                .cast("double")
                .alias("rare_bits")
            )
        )
        joined = lookup(
            lookup(scored.drop("rare", "rare_events"), rare_token_sums, "row"),
            rare_event_sums,
            "row",
        )
        joined = joined.fillna(0, ["rare_known", "rare_gain", "rare_bits"])
        bits = F.col("bits") + F.col("rare_bits")
        base_score = (
            F.col("gain") + F.col("rare_gain") - F.col("n_tokens") * log_denominator
        )
        return materialize(
            joined.select(
                F.col("id").alias(key),
                "n_tokens",
                (F.col("known") + F.col("rare_known")).alias("n_known"),
                base_score.alias("base_score"),
                (bits * -math.log10(2)).alias("score"),
                (bits / F.col("bytes")).alias("bits_per_byte"),
            )
        )


def _score_map_side(
    texts: DataFrame, model: LanguageModel, frequent_words: int, frequent_events: int
) -> DataFrame:
    """Add partial sums over the broadcast events and tokens, and arrays of the remaining ones."""
    top_tokens = model.tokens.where(
        build_frequency_filter(model.tokens, frequent_words)
    ).toArrow()
    model_events = model.mixing.events
    top_event_costs = model.mixing.costs(
        model_events.where(build_frequency_filter(model_events, frequent_events))
    ).toArrow()
    broadcast = texts.sparkSession.sparkContext.broadcast
    tokens_bc = broadcast(
        (top_tokens["key"].to_numpy(), np.log10(top_tokens["count"].to_numpy() + 1))
    )
    events_bc = broadcast(
        (top_event_costs["key"].to_numpy(), top_event_costs["cost"].to_numpy())
    )

    def make_batch_fn():
        (token_keys, log_counts), (event_keys, costs) = tokens_bc.value, events_bc.value
        token_index = pd.Index(token_keys)
        event_index = pd.Index(event_keys)
        # A missing event has index -1, which maps to this zero. Its cost comes from the join instead.
        costs = np.append(costs, 0.0)

        def score_events(texts: pa.Array) -> list:
            events, lengths = extract_events(texts)
            events = events.view(np.int64)
            ends = np.cumsum(lengths)
            indices = event_index.get_indexer(events)
            missing = np.flatnonzero(indices < 0)
            rare_events = to_list_array(
                events[missing], np.diff(np.searchsorted(missing, ends), prepend=0)
            )
            return [
                np.add.reduceat(costs[indices], ends - lengths),
                lengths,
                rare_events,
            ]

        def score_batch(texts: pa.Array) -> list:
            tokens, text_indices = _hash_tokens(texts)
            indices = token_index.get_indexer(tokens)
            found = indices >= 0
            n_tokens = np.bincount(text_indices)
            n_known = np.bincount(text_indices[found], minlength=len(texts))
            log_count_sums = np.bincount(
                text_indices[found], log_counts[indices[found]], len(texts)
            ).astype(np.float64)
            return [
                *score_events(texts),
                n_tokens,
                n_known,
                log_count_sums,
                to_list_array(tokens[~found], n_tokens - n_known),
            ]

        return score_batch

    fields = (
        "bits double, bytes long, rare_events array<long>, "
        "n_tokens long, known long, gain double, rare array<long>"
    )
    return map_text_batches(texts, "text", make_batch_fn, fields)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and the index of its text. The end-of-text token has hash 0."""
    word_hashes, text_indices = hash_words(pc.ascii_lower(texts))
    indices = np.arange(len(texts))
    ends = np.searchsorted(text_indices, indices, side="right")
    return np.insert(word_hashes.view(np.int64), ends, 0), np.insert(
        text_indices, ends, indices
    )
