"""Hashed word shingle sets, and frequency tiers that order a corpus's common shingles last."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulbook.llm.batches import (
    HASH_MULTIPLIER,
    count_keys,
    hash_words,
    build_frequency_filter,
)
from haulbook.session import materialize
from haulbook.sources.storage import scratch_folder

MAX_COMMON_SHINGLES = 1 << 19


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    ASCII case is ignored. A text with at least one but fewer than ``width`` words has one shingle.
    """
    word_hashes, text_indices = hash_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that no shingle spans two texts and short texts still fill a shingle.
    padded = np.zeros(len(word_hashes) + width * len(texts), np.uint64)
    padded[np.arange(len(word_hashes)) + (width - 1) * text_indices] = word_hashes
    shingles = padded[: len(padded) - width + 1].copy()
    for offset in range(1, width):
        shingles *= HASH_MULTIPLIER
        shingles += padded[offset:][: len(shingles)]

    starts = np.cumsum(word_counts + width - 1) - (word_counts + width - 1)
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    shingles_per_text = [
        np.sort(shingles.view(np.int64)[start:stop])
        for start, stop in zip(starts, stops)
    ]
    flattened = np.concatenate(shingles_per_text)
    ends = np.cumsum(stops - starts)
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(flattened[1:] == flattened[:-1]) + 1, ends
    )
    sizes = np.diff(ends - np.searchsorted(duplicate_indices, ends), prepend=0)
    return np.delete(flattened, duplicate_indices), sizes


def find_common_shingles(
    df: DataFrame, text: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles most repeated across distinct texts in a batch slice, and their tiers.

    All texts are scanned, but at most :data:`MAX_COMMON_SHINGLES` shingles are returned. The tiers
    only decide which shingles are checked first, so they affect join runtime but never the result.
    """

    def find_repeated_shingles(texts: pa.Array) -> np.ndarray:
        shingles = np.sort(compute_shingle_sets(texts.unique(), width)[0])
        return shingles[1:][shingles[1:] == shingles[:-1]]

    with scratch_folder(df.sparkSession, "shingles") as scratch:
        counts = materialize(
            count_keys(df, text, find_repeated_shingles, 2 << 20), scratch
        )
        top_shingles = counts.where(
            build_frequency_filter(counts, MAX_COMMON_SHINGLES)
        ).toArrow()
    return top_shingles["key"].to_numpy(), (
        1 + np.log2(top_shingles["count"].to_numpy()) // 2
    ).astype(np.uint8)


def build_tier_lookup(
    shingles: np.ndarray, tiers: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps shingles to their tiers, defaulting to 0 for unknown shingles."""
    index = pd.Index(shingles)
    padded_tiers = np.append(tiers, np.uint8(0))
    return lambda keys: padded_tiers[index.get_indexer(keys)]
