"""Encode and decode text with a SentencePiece BPE model, matching the library's output exactly.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair, re-encoded on its
own, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
The encoder therefore avoids running merges over a whole word. It scans left to right, takes the
longest piece that is compatible with the previous one, and backtracks when there is none.
"""

from __future__ import annotations

import re
import weakref
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import BoundedCache, to_list_array, map_text_batches
from haulbook.llm.vocabularies import read_vocabulary

SPACE_MARKER = "▁"

# Covers whitespace, compatibility forms and unknown characters, where other model types differ.
_PROBE_TEXT = " A  ﬁne\ttest,\nＡ½ ①\U000f0000 unbelievably internationalised 1234 "
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class SentencePieceModel:
    """A model's piece ids and merge scores, and the bytes that each id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> SentencePieceModel:
        """Load a BPE model with byte fallback and no normalisation; otherwise raise ValueError."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(name, folder)
        )
        model = cls(
            {},
            {},
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            [],
        )
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                model.surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                model.surfaces.append(processor.decode([piece_id]).encode())
            else:
                model.surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                model.ids[piece], model.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        has_multiword_pieces = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.ids
        )
        if has_multiword_pieces or Encoder(model).encode(
            _PROBE_TEXT
        ).tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{name} is not a BPE model with byte fallback and no normalisation"
            )
        return model


class Encoder:
    """Per-task backtracking BPE encoder with bounded caches for words and piece pairs."""

    def __init__(self, model: SentencePieceModel):
        self._scores = model.scores
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in model.ids:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next(
                (p for p in prefixes if p in model.ids or len(p) == 1), ""
            )
        self._matcher.make_automaton()
        self._words = _build_word_pattern(model).findall

        def pack_ids(piece: str) -> bytes:
            if piece in model.ids:
                return array("i", [model.ids[piece]]).tobytes()
            return array(
                "i", [model.byte_ids[byte] for byte in piece.encode()]
            ).tobytes()

        self._packed = BoundedCache(pack_ids).__getitem__
        # A reference cycle would keep the caches alive in the reused Python worker after the task.
        weak_self = weakref.proxy(self)
        self._agree = BoundedCache(partial(Encoder._survive_merging, weak_self))
        self._encoded = BoundedCache(
            partial(Encoder._encode_word, weak_self)
        ).__getitem__

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids."""
        words = (
            self._words(SPACE_MARKER + text.replace(" ", SPACE_MARKER)) if text else []
        )
        return np.frombuffer(b"".join(map(self._encoded, words)), np.int32)

    def _encode_word(self, word: str) -> bytes:
        longest_match = [*word, ""]
        for last_index, (offset, piece) in self._matcher.iter(word):
            longest_match[last_index - offset] = piece
        # A prefix has only one valid encoding, so a position that failed once always fails.
        failed_bitmap = bytearray(len(word) // 8 + 1)
        is_compatible = self._agree
        get_shorter_prefix = self._shorter.get
        stack, pos, piece = [""], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if (
                not failed_bitmap[end >> 3] >> (end & 7) & 1
                and is_compatible[stack[-1], piece]
            ):
                stack.append(piece)
                pos, piece = end, longest_match[end]
            elif not (piece := get_shorter_prefix(piece)):
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= len(piece)
        return b"".join(map(self._packed, stack))

    def _survive_merging(self, pair: tuple[str, str]) -> bool:
        """Return whether running BPE on two concatenated pieces reproduces those pieces."""
        get_score = self._scores.get
        no_merge = float("-inf")
        symbols = list(pair[0] + pair[1])
        merge_scores = [
            get_score(left + right, no_merge)
            for left, right in zip(symbols, symbols[1:])
        ]
        boundary = len(pair[0]) - 1
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            if i == boundary:
                return False
            boundary -= i < boundary
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return len(symbols) == 1 + bool(pair[0])


class Decoder:
    """Decodes token ids back into text."""

    def __init__(self, model: SentencePieceModel):
        self._surfaces = np.array(model.surfaces, object)
        self._silent = np.array([not surface for surface in model.surfaces])
        self._spaced = {
            piece_id
            for piece, piece_id in model.ids.items()
            if piece[0] == SPACE_MARKER
        }

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids, dropping the leading space added by encoding. Invalid bytes become U+FFFD."""
        is_empty = self._silent[ids]
        runs = np.split(self._surfaces[ids], np.flatnonzero(is_empty))
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        return (
            text[1:] if text and int(ids[is_empty.argmin()]) in self._spaced else text
        )


def encode_texts(
    df: DataFrame,
    model: SentencePieceModel,
    text: str = "text",
    *,
    decoded: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each text without BOS or EOS tokens. No shuffle is needed.

    If ``decoded`` is set, also decode the ids into a ``decoded`` column in the same pass.
    Null or empty text has no ids and decodes to an empty string. Duplicate rows and other columns
    are preserved, and existing output columns are replaced. Ties in merge score go to the leftmost
    pair. Text is never truncated, and an empty input returns no rows.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    def create_worker():
        local_model = SentencePieceModel(**broadcast_model.value)
        encoder = Encoder(local_model)
        decoder = Decoder(local_model)

        def encode_batch(texts: pa.Array) -> list:
            ids = [encoder.encode(value) for value in texts.to_pylist()]
            columns = [
                to_list_array(np.concatenate(ids), [len(row_ids) for row_ids in ids])
            ]
            if decoded:
                columns.append(pa.array(map(decoder.decode, ids), pa.string()))
            return columns

        return encode_batch

    return map_text_batches(
        df, text, create_worker, "ids array<int>" + ", decoded string" * decoded
    )


def decode_ids(df: DataFrame, model: SentencePieceModel, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each array of token ids.

    A null or empty array decodes to an empty string. An array with a null or unknown id gives null.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))
    vocab_size = len(model.surfaces)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(SentencePieceModel(**broadcast_model.value))
        for batch in batches:
            id_arrays = (row.values.fill_null(-1).to_numpy() for row in batch)
            texts = (
                (
                    decoder.decode(row_ids)
                    if ((row_ids >= 0) & (row_ids < vocab_size)).all()
                    else None
                )
                for row_ids in id_arrays
            )
            yield pa.array(texts, pa.string())

    input_ids = F.coalesce(F.col(ids), F.array()).cast("array<long>")
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(input_ids))


def _build_word_pattern(model: SentencePieceModel) -> re.Pattern:
    """Build a regex that splits text at boundaries no piece can cross.

    It splits before spaces and between letters and non-letters. A letter is any character connected
    to "a", directly or transitively, by appearing in the same piece.
    """
    piece_chars = [set(piece) - {SPACE_MARKER} for piece in model.ids if len(piece) > 1]
    letters: set[str] = set()
    reachable = {"a"}
    while reachable != letters:
        letters = reachable
        reachable = letters.union(
            *(chars for chars in piece_chars if not letters.isdisjoint(chars))
        )
    letter_class = re.escape("".join(sorted(letters)))
    return re.compile(
        f"{SPACE_MARKER}*+(?:[{letter_class}]+|[^{letter_class}{SPACE_MARKER}]*)"
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
