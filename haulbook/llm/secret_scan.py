"""Detect and mask credentials in text using only built-in DataFrame functions.

Three regex patterns detect secrets in known formats. Any other long token is flagged if it is much
more likely under a character Markov model of random strings than under one of ordinary identifiers.
"""

from __future__ import annotations

import json
import math
import operator
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.expressions import let, prefix_scan, to_valid_text

# Maps each kind to (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
MODEL_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, MODEL_KIND)

ALPHABET = ascii_letters + digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# State 0 is the start of a token, and the others are the characters of the alphabet.
_NUM_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios of character transitions in secrets versus ordinary identifiers.

    A token with at least ``min_length`` characters, including a letter, is a secret if its
    transitions average at least ``threshold`` bits and total at least ``min_bits``. The minimum
    total prevents false positives on short words with a few unusual transitions.
    """

    ratios: tuple[float, ...]
    threshold: float = 1.0
    min_length: int = 12
    min_bits: float = 20.0

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token, in bits per character."""
        ratio_table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        bits = F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, i: acc + ratio_table[i]
        )
        return bits / F.greatest(F.length(token), F.lit(1))


def train_secret_model(
    samples: DataFrame, token: str = "token", label: str = "is_secret"
) -> SecretModel:
    """Train a model on labelled tokens, collecting only the transition counts to the driver.

    Rows with a null are dropped, characters outside :data:`ALPHABET` reset to the start state, and
    duplicate rows are counted each time. The model detects nothing unless both labels are present.
    """
    transitions = samples.select(
        F.col(label).cast("boolean").alias("secret"),
        F.explode(_transition_indices(F.col(token))).alias("step"),
    )
    counts = {True: [0] * _NUM_STATES**2, False: [0] * _NUM_STATES**2}
    for is_secret, transition, count in (
        transitions.dropna().groupBy("secret", "step").count().collect()
    ):
        counts[is_secret][transition] = count
    if not (any(counts[True]) and any(counts[False])):
        return SecretModel((0.0,) * _NUM_STATES**2)
    pairs = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
    )
    return SecretModel(
        tuple(
            round(math.log2(p_secret / p_ordinary), 4) for p_secret, p_ordinary in pairs
        )
    )


def build_training_samples(
    df: DataFrame, text: str = "text", max_texts: int = 2_000
) -> DataFrame:
    """Generate labelled tokens (``token``, ``is_secret``) from an unlabelled corpus.

    Samples the ``max_texts`` distinct texts with the lowest hashes and strips pattern matches from
    them. Negative examples are their words, and adjacent words joined in common identifier styles.
    Positive examples are digests of the same words in common key encodings.
    """
    texts = df.select(to_valid_text(text).alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_hashes = texts.select("draw").distinct().orderBy("draw").limit(max_texts)
    secret_regex = "|".join(
        f"(?:{pattern})" for pattern, _, _ in SECRET_PATTERNS.values()
    )
    words = F.regexp_extract_all(
        F.regexp_replace("text", secret_regex, " "), F.lit(f"{_TOKEN_CHAR_PATTERN}+"), 0
    )
    bigrams = let(
        words,
        lambda tokens: F.transform(
            tokens,
            lambda word, i: F.struct(word.alias("a"), F.get(tokens, i + 1).alias("b")),
        ),
    )
    pairs = (
        texts.join(F.broadcast(sampled_hashes), "draw")
        .distinct()
        .select(F.inline(bigrams))
    )

    a, b = F.col("a"), F.coalesce("b", "a")
    pair_hash = F.pmod(F.xxhash64("a", "b"), F.lit(1 << 30)).cast("int")
    identifier_styles = [
        a,
        F.concat(a, b),
        F.concat(a, F.initcap(b)),
        F.concat(F.initcap(a), F.initcap(b)),
        F.upper(F.concat_ws("_", a, b)),
        *(F.concat_ws(separator, a, b) for separator in "_-/"),
        F.concat_ws("-", a, pair_hash % 2_500, b),
    ]
    digest = F.md5(F.concat_ws(" ", a, b))
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 21)
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    key_encodings = [
        digest,
        base64,
        url_safe,
        base62,
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    examples = [
        F.struct(
            F.array(*variants)[pair_hash % len(variants)].alias("token"),
            F.lit(label).alias("is_secret"),
        )
        for variants, label in ((identifier_styles, False), (key_encodings, True))
    ]
    return pairs.distinct().select(F.inline(F.array(*examples)))


def find_secrets(
    df: DataFrame,
    model: SecretModel,
    text: str = "text",
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and ``end`` of each secret, without a shuffle.

    Offsets are zero-based code points and the end is exclusive. An assignment's span covers only
    its value, or the full match including the keyword if ``whole_matches`` is set.
    Spans are sorted by start, then in :data:`SECRET_KINDS` order. Different kinds may overlap, but
    model detections that duplicate a pattern match are dropped. Null or empty text has no spans.
    Duplicate rows and other columns are preserved, and an existing ``spans`` column is replaced.
    Text is never truncated, and an empty input returns no rows.
    """

    def looks_random(match: Column) -> Column:
        token = match["secret"]
        min_ratio = F.greatest(F.lit(model.threshold), model.min_bits / F.length(token))
        return token.rlike("[A-Za-z]") & (model.log_ratio(token) >= min_ratio)

    def find_spans(valid_text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(valid_text, kind) for kind in SECRET_PATTERNS
        ]
        tokens = _find_matches(
            valid_text,
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{model.min_length},}}",
            0,
        )
        model_spans = _matches_to_spans(F.filter(tokens, looks_random), MODEL_KIND)
        spans = let(
            F.sort_array(F.concat(*pattern_spans, model_spans)), _deduplicate_spans
        )
        return _named(_extend_to_match_start(spans) if whole_matches else spans)

    return df.withColumn("spans", let(to_valid_text(text), find_spans))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous range covered by spans with one ``mask``.

    Text without spans is returned unchanged.
    """

    def apply_masks(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            sliced = F.transform(
                F.sequence(start, stop - 1), lambda i: chars[i.cast("int")]
            )
            return F.when(start < stop, F.array_join(sliced, "")).otherwise("")

        def build_masked_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            starts_range = (i == 0) | (span["start"] > prev_end)
            return F.when(
                starts_range, F.concat(slice_text(prev_end, span["start"]), F.lit(mask))
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars).cast("long"))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    masked = let(
        F.split(text, ""),
        lambda chars: let(max_ends, lambda ends: apply_masks(chars, ends)),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _find_matches(text: Column, pattern: str, group: int) -> Column:
    """Return the trailing ``secret`` group, ``length`` and ``end`` of each leftmost match."""

    def locate_matches(secrets: Column) -> Column:
        full_matches = (
            F.regexp_extract_all(text, F.lit(pattern), 0) if group else secrets
        )
        return let(
            F.transform(full_matches, F.length),
            lambda lengths: build_match_structs(secrets, lengths),
        )

    def build_match_structs(secrets: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(secrets))
        deltas = F.zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length)
        ends = F.when(F.size(secrets) > 0, prefix_scan(deltas, operator.add)).otherwise(
            F.array()
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                secrets[i].alias("secret"), lengths[i].alias("length"), end.alias("end")
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), group), locate_matches)


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = SECRET_PATTERNS[kind]
    matches = _find_matches(text, pattern, group)
    return _matches_to_spans(
        F.filter(matches, lambda match: F.length(match["secret"]) >= min_length), kind
    )


def _matches_to_spans(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match["end"] - F.length(match["secret"])).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("rank"),
            match["end"].alias("end"),
            (match["end"] - match["length"]).alias("match_start"),
        ),
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop model spans covered by a pattern span with the same start. The input must be sorted."""

    def should_keep(span: Column, i: Column) -> Column:
        preceding = F.array(
            *[F.get(spans, i - lag) for lag in range(1, len(SECRET_KINDS))]
        )
        is_duplicate = F.exists(
            F.array_compact(preceding),
            lambda other: (other["start"] == span["start"])
            & (other["end"] >= span["end"]),
        )
        return (span["rank"] < len(SECRET_PATTERNS)) | ~is_duplicate

    return F.filter(spans, should_keep)


def _extend_to_match_start(spans: Column) -> Column:
    """Extend each span to the start of its full match and re-sort the spans."""

    def extend_span(span: Column) -> Column:
        start = span["match_start"].alias("start")
        return F.struct(start, span["rank"].alias("rank"), span["end"].alias("end"))

    return F.sort_array(F.transform(spans, extend_span))


def _named(spans: Column) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each transition into an :data:`ALPHABET` character."""

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    chars = F.array_remove(F.split(token, ""), "")
    states = F.transform(chars, lambda char: F.instr(F.lit(ALPHABET), char))
    return F.filter(
        let(states, to_transitions), lambda transition: transition % _NUM_STATES > 0
    )


def _estimate_transition_probabilities(counts: list[int]) -> list[float]:
    """Estimate P(next state | current state), smoothed towards the character unigram distribution.

    Smoothing scales with the sample size, so a few real keys mislabelled as ordinary tokens cannot
    make transitions between otherwise rare characters look ordinary.
    """
    total = sum(counts)
    unigram_probs = [
        (sum(counts[state::_NUM_STATES]) + 1) / (total + _NUM_STATES)
        for state in range(_NUM_STATES)
    ]
    prior_weight = max(total / 1_000, _NUM_STATES)
    probabilities = []
    for state in range(_NUM_STATES):
        row = counts[state * _NUM_STATES : (state + 1) * _NUM_STATES]
        row_total = sum(row)
        probabilities += [
            (n + prior_weight * p) / (row_total + prior_weight)
            for n, p in zip(row, unigram_probs)
        ]
    return probabilities
