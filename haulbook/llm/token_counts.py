"""Compute exact token counts for a byte-level BPE vocabulary without generating token ids."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from haulbook.llm.batches import BoundedCache, SliceWorker, map_text_batches
from haulbook.llm.vocabularies import read_vocabulary

# Byte-level pre-tokenization: splits text into chunks that merges never cross.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class BpeVocabulary:
    """BPE merge ranks keyed by pairs of byte strings, plus the special tokens.

    ``too_new`` holds the letters and digits missing from the Unicode tables of ``tokenizers``.
    """

    ranks: dict[tuple[bytes, bytes], int]
    specials: tuple[str, ...] = ()
    too_new: str = ""

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> BpeVocabulary:
        """Load a ``tokenizers`` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(read_vocabulary(name, folder))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{name} is not a plain byte-level byte-pair tokenizer")
        byte_decoder = _build_byte_decoder()
        ranks = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            ranks[
                tuple(
                    symbol.translate(byte_decoder).encode("latin-1") for symbol in pair
                )
            ] = rank
        special_tokens = tuple(token["content"] for token in config["added_tokens"])
        return cls(ranks, special_tokens, _find_unsupported_chars())

    def count(self, chunk: str) -> int:
        """Count a chunk's tokens as its byte length minus the number of merges, in O(n log n).

        Symbols form a doubly linked list indexed by start offset. The heap holds each mergeable
        adjacent pair with its rank and its start, split and end offsets. A popped entry is stale,
        and skipped, if those offsets are no longer symbol boundaries. Ties go to the leftmost pair.
        """
        data = chunk.encode()
        size, get_rank = len(data), self.ranks.get
        symbols = [data[i : i + 1] for i in range(size)]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_pos[left] != right or next_pos[right] != end:
                continue
            num_merges += 1
            symbols[left] = merged = data[left:end]
            next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
            if (
                left
                and (rank := get_rank((symbols[prev_pos[left]], merged))) is not None
            ):
                heappush(heap, (rank, prev_pos[left], left, end))
            if end < size and (rank := get_rank((merged, symbols[end]))) is not None:
                heappush(heap, (rank, left, end, next_pos[end]))
        return size - num_merges


def count_tokens(
    df: DataFrame, vocabulary: BpeVocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, without a shuffle.

    Null or empty text has zero tokens, and each special token counts as one. Duplicate rows and
    other columns are preserved, and an existing ``n_tokens`` column is replaced. Ties in merge rank
    go to the leftmost pair. Text is never truncated, and an empty input returns no rows.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return map_text_batches(
        df,
        text,
        lambda: _build_token_counter(BpeVocabulary(**broadcast_vocab.value)),
        "n_tokens long",
    )


def _build_token_counter(vocabulary: BpeVocabulary) -> SliceWorker:
    cached_count = BoundedCache(vocabulary.count).__getitem__
    pretokenize = _build_pretokenizer(vocabulary.too_new)
    specials_longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = regex.compile(
        "|".join(map(regex.escape, specials_longest_first)) or "(?!)"
    )

    def count(text: str) -> int:
        parts = special_pattern.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(cached_count, pretokenize(part))) for part in parts)
        )

    return lambda texts: [pa.array(map(count, texts.to_pylist()), pa.int64())]


def _build_pretokenizer(unsupported_chars: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that splits text exactly as ``tokenizers`` does.

    The few texts that contain unsupported characters fall back to a slower pattern.
    """
    fast_split = regex.compile(PRETOKENIZER_PATTERN).findall
    if not unsupported_chars:
        return fast_split
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unsupported_chars), lambda item: ord(item[1]) - item[0]
        )
    )
    char_ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    fallback_pattern = re.sub(
        r"\\p\{.\}",
        lambda match: f"[{match[0]}--[{char_ranges}]]",
        PRETOKENIZER_PATTERN,
    )
    fallback_split = regex.compile(fallback_pattern, regex.VERSION1).findall
    find_candidates = re.compile(
        f"[{unsupported_chars[0]}-{unsupported_chars[-1]}]"
    ).findall
    unsupported_set = frozenset(unsupported_chars)
    return lambda text: (
        fast_split(text)
        if unsupported_set.isdisjoint(find_candidates(text))
        else fallback_split(text)
    )


def _find_unsupported_chars() -> str:
    """Return the Unicode letters and digits that ``tokenizers`` does not recognize.

    When it pre-tokenizes a string of all letters, or all digits, every second chunk consists of
    characters that it misclassifies.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    unsupported = []
    for category in "LN":
        category_chars = "".join(regex.findall(rf"\p{{{category}}}+", all_chars))
        chunks = ByteLevel(add_prefix_space=False).pre_tokenize_str(category_chars)
        unsupported += "".join(
            category_chars[start:end] for _, (start, end) in chunks[1::2]
        )
    return "".join(sorted(unsupported))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map the vocabulary file's placeholder code points back to byte values.

    The file stores bytes that are unprintable in Latin-1 as consecutive code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))
