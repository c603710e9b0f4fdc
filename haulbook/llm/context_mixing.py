"""A bit-level language model using logistic context mixing (Mahoney, "Adaptive weighing", 2005).

Each predictor looks up how often the next bit was 0 or 1, given a subset of the preceding bytes.
A mixer sums their logits using a weight set selected by a gate, and an adaptive probability map
(APM) refines the result. The mixer and the APM are trained online in mini-batches.

Every prediction depends only on an *event*: a byte together with its preceding bytes. The corpus
is therefore aggregated into event counts first, which avoids redundant evaluation and makes the
model independent of how the corpus is partitioned.

The counters are materialized as a table with one row per context, so they grow with the corpus
and contexts never collide. The most frequent contexts are broadcast, and the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import count_keys, build_frequency_filter, to_list_array
from haulbook.operators.joins import lookup
from haulbook.session import materialize, estimate_task_count

HISTORY_BYTES = 4

# One bit mask per predictor over the preceding bytes. The most recent byte is least significant.
CONTEXT_MASKS = (0, 0xFFFF00, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF)

MAX_BROADCAST_COUNTERS = 1 << 20

# Neither byte occurs in UTF-8. _PAD fills the history before a text, and _END terminates the text.
_PAD, _END = b"\xfe" * 7, b"\xff"

_CONFIDENCE_THRESHOLDS = np.array([1, 2, 4, 16, 256], np.float32)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS**2 * 2 * (HISTORY_BYTES + 1)
_MAX_LOGIT = 16
_NUM_KNOTS = _MAX_LOGIT + 2
_MIXER_RATE, _MAP_RATE = 0.1, 0.1
_EVENTS_PER_UPDATE = 128
_EVENTS_PER_BATCH = 8_192
_SAMPLES_PER_SHARD = 250_000


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the number of events per text.

    Each text is normalized first: ASCII letters are lowercased, words are joined by single spaces,
    and an end marker is appended.
    """
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    streams = [b" ".join(raw_text.lower().split()) + _END for raw_text in raw_texts]
    buffer = b"".join(_PAD + stream for stream in streams)
    windows = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,)).astype(np.uint64)
    events = windows[np.frombuffer(buffer, np.uint8)[7:] != _PAD[0]]
    events &= np.uint64((1 << 8 * (HISTORY_BYTES + 1)) - 1)
    return events, np.array([len(stream) for stream in streams])


@dataclass(frozen=True)
class Mixer:
    """Trainable parameters: the mixer's weight sets and the APM's corrections."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full(
            (len(CONTEXT_MASKS), _NUM_GATES), 1 / len(CONTEXT_MASKS), np.float32
        )
    )
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros(256 * _NUM_KNOTS, np.float32)
    )


@dataclass(frozen=True)
class MixingModel:
    """A context mixing model: training event counts, context counters and mixer parameters.

    ``events`` holds the materialized ``count`` of each training event (``key``). ``head`` holds the
    counters of the frequent contexts, and ``tail`` holds the rest, with one row per ``context``.
    Each element of ``followers`` packs a count with the next byte in the lowest eight bits.
    """

    events: DataFrame
    head: Broadcast[_CounterTable]
    tail: DataFrame
    mixer: Mixer = field(default_factory=Mixer)

    def costs(self, events: DataFrame) -> DataFrame:
        """Return the ``cost`` in bits of each distinct event (``key``), including unseen events."""
        head, mixer = self.head, self.mixer

        def compute_costs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, counts in _iter_event_counts(batch, head.value):
                    forward = _ForwardPass(mixer, chunk["key"].to_numpy(), counts)
                    nats = np.log1p(
                        np.exp(
                            np.where(forward.bits, -forward.refined, forward.refined)
                        )
                    )
                    bits = nats.reshape(-1, 8).sum(axis=1) / math.log(2)
                    yield pa.record_batch([chunk["key"], bits], ["key", "cost"])

        joined = _join_tail_counters(events.select("key").distinct(), self)
        return joined.mapInArrow(compute_costs, "key long, cost double")


class _CounterTable:
    """In-memory counters, stored as sorted (context, byte) pairs with cumulative counts."""

    def __init__(self, contexts: pa.Array, followers: pa.ListArray):
        packed = followers.flatten().to_numpy()
        repeated_contexts = np.repeat(
            contexts.to_numpy(), followers.value_lengths().to_numpy()
        )
        self._pairs, first_indices = np.unique(
            repeated_contexts << 8 | packed & 0xFF, return_index=True
        )
        self._sums = np.concatenate([[0], np.cumsum(packed[first_indices] >> 8)])

    def holds(self, contexts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the contexts that have counters in this table."""
        return self._below(contexts + 1 << 8) > self._below(contexts << 8)

    def bit_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Return 0/1 counts for each bit of each pair's byte, given its context and earlier bits."""
        counts = np.empty((len(pairs), 8, 2), np.float32)
        low = self._below(pairs >> 8 << 8)
        high = self._below((pairs | 0xFF) + 1)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = self._below((pairs >> shift | 1) << shift)
            counts[:, bit_index, 0], counts[:, bit_index, 1] = (
                middle - low,
                high - middle,
            )
            is_one = pairs >> shift & 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts

    def _below(self, pairs: np.ndarray) -> np.ndarray:
        return self._sums[np.searchsorted(self._pairs, pairs)]


class _ForwardPass:
    """A forward pass that retains the intermediate values needed for a gradient update.

    With ``unseen``, each event's own occurrence is first subtracted from the counters
    (leave-one-out), so that the mixer learns how reliable they are on new text.

    The gate is selected by the counts of the two longest contexts, whether the longest has always
    been followed by the same bit, and the byte's offset within its word. The offset tells the mixer
    which contexts extend into the previous word, where they are much less predictive.
    """

    def __init__(
        self, mixer: Mixer, events: np.ndarray, counts: np.ndarray, unseen: bool = False
    ):
        marked_bytes = (events & 0xFF)[:, None] | 0x100
        bit_prefixes = (marked_bytes >> np.arange(8, 0, -1)).ravel()
        self.bits = (marked_bytes >> np.arange(7, -1, -1) & 1).ravel()
        counts = counts.reshape(len(CONTEXT_MASKS), -1, 2)
        zeros, ones = counts[..., 0], counts[..., 1]
        if unseen:
            zeros = zeros - (1 - self.bits)
            ones = ones - self.bits
        self.inputs = np.log((ones + 0.25) / (zeros + 0.25))
        second_level, top_level = np.searchsorted(
            _CONFIDENCE_THRESHOLDS, zeros[-2:] + ones[-2:], side="right"
        )
        confidence = (top_level * _NUM_CONFIDENCE_LEVELS + second_level) * 2 + (
            np.minimum(zeros[-1], ones[-1]) == 0
        )
        history = events[:, None] >> 8 * np.arange(1, HISTORY_BYTES + 1) & 0xFF
        word_offsets = np.cumprod(
            (history != ord(" ")) & (history != _PAD[0]), axis=1
        ).sum(axis=1)
        self.gates = confidence * (HISTORY_BYTES + 1) + np.repeat(word_offsets, 8)
        mixed = (mixer.weights[:, self.gates] * self.inputs).sum(
            axis=0, dtype=np.float64
        )
        self.mixed = mixed.clip(-_MAX_LOGIT, _MAX_LOGIT)

        self.lean, lower_knots = np.modf((self.mixed + _MAX_LOGIT) / 2)
        self.knots = bit_prefixes * _NUM_KNOTS + lower_knots.astype(np.int64)
        left = mixer.corrections[self.knots]
        right = mixer.corrections[self.knots + 1]
        self.refined = self.mixed + left + self.lean * (right - left)


def train_mixing_model(
    df: DataFrame, text: str = "text", frequent_counters: int = MAX_BROADCAST_COUNTERS
) -> MixingModel:
    """Train a model on every byte of the given texts. With no texts, each byte costs eight bits.

    At most ``frequent_counters`` (context, byte) pairs are broadcast. This does not affect costs.
    """
    events = materialize(count_keys(df, text, lambda texts: extract_events(texts)[0]))
    distinct_count, total_count = events.agg(F.count("*"), F.sum("count")).first()
    counters = materialize(_count_next_bytes(events))
    is_frequent = build_frequency_filter(
        counters, frequent_counters, F.size("followers")
    )
    head_table = counters.filter(is_frequent).select("context", "followers").toArrow()
    head = _CounterTable(*(column.combine_chunks() for column in head_table.columns))
    tail = counters.filter(~is_frequent).drop("count")
    model = MixingModel(events, df.sparkSession.sparkContext.broadcast(head), tail)
    return (
        replace(model, mixer=_train_mixer(model, distinct_count, total_count))
        if distinct_count
        else model
    )


def _compute_contexts(events: np.ndarray) -> np.ndarray:
    """Return a context key per predictor and event: the predictor index, then the masked history."""
    return np.stack(
        [
            events >> 8 & mask | i << 8 * HISTORY_BYTES
            for i, mask in enumerate(CONTEXT_MASKS)
        ]
    )


def _count_next_bytes(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per ``context``, with its ``count`` and up to 256 ``followers``."""
    history = F.shiftright("key", 8)
    byte = F.col("key").bitwiseAND(0xFF)
    contexts = [
        history.bitwiseAND(mask) + (i << 8 * HISTORY_BYTES)
        for i, mask in enumerate(CONTEXT_MASKS)
    ]
    follower = F.shiftleft("count", 8) + F.col("byte")
    return (
        events.select(
            F.explode(F.array(*contexts)).alias("context"), byte.alias("byte"), "count"
        )
        .groupBy("context", "byte")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(F.collect_list(follower).alias("followers"), F.sum("count").alias("count"))
    )


def _join_tail_counters(events: DataFrame, model: MixingModel) -> DataFrame:
    """Add a ``tail`` column to distinct events with their counter rows that were not broadcast."""
    head = model.head

    def find_missing_contexts(keys: pa.Array) -> pa.Array:
        contexts = _compute_contexts(keys.to_numpy()).T
        unique_contexts, inverse = np.unique(contexts.ravel(), return_inverse=True)
        is_missing = ~head.value.holds(unique_contexts)[inverse].reshape(contexts.shape)
        return to_list_array(contexts[is_missing], is_missing.sum(axis=1))

    event_contexts = events.withColumn(
        "context", F.arrow_udf(find_missing_contexts, "array<long>")("key")
    )
    event_contexts = event_contexts.withColumn("context", F.explode_outer("context"))
    # Force a sort-merge join: the arrays are many times larger in memory than in storage, which
    # Spark's size estimate would miss.
    joined = lookup(
        event_contexts, model.tail.hint("merge"), "context", spread_by="key"
    )
    counter_row = F.when(F.isnotnull("followers"), F.struct("context", "followers"))
    return joined.groupBy(*events.columns).agg(
        F.collect_list(counter_row).alias("tail")
    )


def _iter_event_counts(
    batch: pa.RecordBatch, head: _CounterTable
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of joined events with counts indexed by (predictor, event, bit, bit value)."""
    for offset in range(0, len(batch), _EVENTS_PER_BATCH):
        chunk = batch.slice(offset, _EVENTS_PER_BATCH)
        events = chunk["key"].to_numpy()
        tail = _CounterTable(*chunk["tail"].flatten().flatten())
        pairs = _compute_contexts(events) << 8 | events & 0xFF
        unique_pairs, inverse = np.unique(pairs.ravel(), return_inverse=True)
        counts = head.bit_counts(unique_pairs) + tail.bit_counts(unique_pairs)
        yield chunk, counts.take(inverse.reshape(pairs.shape), axis=0)


def _train_mixer(model: MixingModel, distinct_count: int, total_count: int) -> Mixer:
    """Train one mixer online per shard of events, then average the parameters across shards.

    A frequent event is split into several samples rather than given one very large weight.
    """
    head = model.head
    num_shards = math.ceil(2 * distinct_count / _SAMPLES_PER_SHARD)

    def train_shard(shard: pa.Table) -> pa.Table:
        batches = shard.sort_by("turn").combine_chunks().to_batches()
        mixer = _fit_adagrad(
            chunk
            for batch in batches
            for chunk in _iter_event_counts(batch, head.value)
        )
        values = np.concatenate([mixer.weights.ravel(), mixer.corrections])
        return pa.table({"parameter": np.arange(len(values)), "value": values})

    events = _join_tail_counters(model.events, model)
    repeats = F.ceil(F.col("count") / (total_count / distinct_count))
    samples = events.withColumn(
        "visit", F.explode(F.sequence(F.lit(1), repeats))
    ).select(
        "key",
        "tail",
        (F.col("count") / repeats).alias("weight"),
        F.xxhash64("key", "visit").alias("turn"),
    )
    shard_params = (
        samples.withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .repartition(estimate_task_count(model.events), "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "parameter long, value float")
    )
    means = (
        shard_params.groupBy("parameter")
        .agg(F.avg("value").cast("float").alias("value"))
        .toArrow()
    )
    weights, corrections = np.split(
        means.sort_by("parameter")["value"].to_numpy(), [model.mixer.weights.size]
    )
    return Mixer(weights.reshape(model.mixer.weights.shape), corrections)


def _fit_adagrad(chunks: Iterator[tuple[pa.RecordBatch, np.ndarray]]) -> Mixer:
    """Fit a mixer to the events in order, minimizing log loss with mini-batch AdaGrad."""
    mixer = Mixer()
    mixer_grad_sq = np.ones(mixer.weights.shape)
    map_grad_sq = np.ones(mixer.corrections.shape)
    for chunk, counts in chunks:
        events = chunk["key"].to_numpy()
        sample_weights = chunk["weight"].to_numpy()
        for offset in range(0, len(events), _EVENTS_PER_UPDATE):
            minibatch = slice(offset, offset + _EVENTS_PER_UPDATE)
            forward = _ForwardPass(
                mixer, events[minibatch], counts[:, minibatch], unseen=True
            )
            bit_weights = np.repeat(sample_weights[minibatch], 8)

            error = bit_weights * (forward.bits - 1 / (1 + np.exp(-forward.mixed)))
            grad = np.stack(
                [
                    np.bincount(forward.gates, error * logits, _NUM_GATES)
                    for logits in forward.inputs
                ]
            )
            mixer_grad_sq += grad**2
            mixer.weights[:] += _MIXER_RATE * grad / np.sqrt(mixer_grad_sq)

            error = bit_weights * (forward.bits - 1 / (1 + np.exp(-forward.refined)))
            grad = np.bincount(
                forward.knots, error * (1 - forward.lean), len(map_grad_sq)
            )
            grad += np.bincount(
                forward.knots + 1, error * forward.lean, len(map_grad_sq)
            )
            map_grad_sq += grad**2
            mixer.corrections[:] += _MAP_RATE * grad / np.sqrt(map_grad_sq)
    return mixer
