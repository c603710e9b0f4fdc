"""Tests that token counts and piece IDs match the tokenizers and sentencepiece libraries."""

import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulbook.llm import queries
from haulbook.llm.sentence_pieces import (
    Decoder,
    Encoder,
    SentencePieceModel,
    decode_ids,
    encode_texts,
)
from haulbook.llm.token_counts import BpeVocabulary, count_tokens
from haulbook.llm.vocabularies import (
    BPE_VOCABULARY_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, create_df, read_rows

EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext| <s></s><unk><0x41>",
    "it's we'LL they've  two   spaces \n\n  end  ",
    *[
        " " * num_spaces + "x" + " " * num_spaces
        for num_spaces in (1, 2, 3, 15, 16, 17, 31, 33, 100)
    ],
    *[fragment * 5_003 for fragment in ("a", "=", " ", "\n", "ab", "é")],
    generate_text(1, 30_000).replace(" ", ""),
    generate_text(2, 400_000),
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
CHARACTERS = st.one_of(
    st.sampled_from("  ▁aeinrst.-=\nÉ"), st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_buffer(read_vocabulary(BPE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def coders(model):
    return Encoder(model), Decoder(model)


def test_counts_tokens_in_edge_case_and_long_texts(spark, byte_library):
    counts_df = count_tokens(
        documents(spark, ROWS, "n_tokens", "kept"),
        BpeVocabulary.load(BPE_VOCABULARY_FILE),
    )
    expected = [
        (doc_id, len(byte_library.encode(text or "")), "clash") for doc_id, text in ROWS
    ]
    assert_rows(counts_df.drop("text"), expected)


def test_pretokenization_matches_reference_across_code_points(spark, byte_library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s  {chr(code_point)}"
            for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))),
        BpeVocabulary.load(BPE_VOCABULARY_FILE),
    )
    assert_rows(
        counts_df.drop("text"),
        list(enumerate(map(len, byte_library.encode_batch(texts)))),
    )


def test_encodes_and_decodes_edge_case_and_long_texts(spark, model, piece_library):
    encoded_df = encode_texts(
        documents(spark, ROWS, "ids", "decoded"), model, decoded=True
    )
    expected_ids = [piece_library.encode(text or "") for _, text in ROWS]
    expected = [
        (row[0], tuple(ids), piece_library.decode(ids))
        for row, ids in zip(ROWS, expected_ids)
    ]
    assert_rows(encoded_df.drop("text"), expected)


@settings(max_examples=1_500, deadline=None)
@given(st.text(CHARACTERS, max_size=60))
def test_encode_matches_reference_for_arbitrary_text(coders, piece_library, text):
    assert coders[0].encode(text).tolist() == piece_library.encode(text)


def test_encode_matches_reference_for_every_piece(coders, model, piece_library):
    texts = [piece + piece[::-1] + piece for piece in model.ids]
    assert [coders[0].encode(text).tolist() for text in texts] == piece_library.encode(
        texts
    )


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 198, 172, 259, 28705]) | st.integers(0, 31_999)
    )
)
def test_decode_matches_reference_for_arbitrary_ids(coders, piece_library, ids):
    assert coders[1].decode(np.array(ids, np.int64)) == piece_library.decode(ids)


def test_decode_handles_null_empty_and_invalid_ids(spark, model, piece_library):
    id_lists = [None, [], piece_library.encode("olá 😀"), [5, None], [32_000], [-1]]
    decoded_df = decode_ids(
        create_df(spark, "n int, ids array<int>", list(enumerate(id_lists))), model
    )
    assert_rows(
        decoded_df.drop("ids"), list(enumerate(["", "", "olá 😀", None, None, None]))
    )


def test_queries_match_reference_on_sample_data(
    spark, data_root, byte_library, piece_library
):
    data_dir = data_root / "sf0.001"
    expected_counts, expected_round_trips = [], []
    for row in read_rows(data_dir, "documents"):
        num_tokens = len(byte_library.encode(row["text"]))
        ids = piece_library.encode(row["text"])
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 1024)
        )
        digest_inputs = ",".join(map(str, ids)), piece_library.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs]
        expected_round_trips.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.token_counts(spark, data_dir), expected_counts)
    assert_rows(queries.sentencepiece_round_trip(spark, data_dir), expected_round_trips)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.load("word_bpe_49k.json")
