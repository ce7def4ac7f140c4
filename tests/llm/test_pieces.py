"""Test the trie against brute force, Viterbi search against SentencePiece, and lossless round trips."""

from __future__ import annotations

import struct
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sidewatch.llm.pieces import PieceModel, decode_pieces, encode_pieces
from sidewatch.llm.queries import PIECE_VOCABULARY
from sidewatch.llm.tables import tokenizer_file
from sidewatch.llm.trie import DoubleArrayTrie
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


@cache
def public_model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_VOCABULARY))


@cache
def public_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    return model.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


def serialize_unigram_model(
    scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Serialize a unigram model with identity normalization to the protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *[(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)],
    ]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    serialized_pieces = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    ]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    normalizer_spec = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    return (
        b"".join(encode_field(1, piece) for piece in serialized_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("\x00abÿ", min_size=1, max_size=4), unique=True),
    st.text("\x00abcÿ", max_size=20),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    keys, data = [key.encode("latin-1") for key in keys], text.encode("latin-1")
    trie = DoubleArrayTrie.build({key: key_id for key_id, key in enumerate(keys)})
    matches = trie.matches(np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1))
    actual = {
        (start, length, key_id)
        for length, starts, values in matches
        for start, key_id in zip(starts, values)
    }
    assert actual == {
        (start, len(key), key_id)
        for key_id, key in enumerate(keys)
        for start in range(len(data))
        if data.startswith(key, start)
    }


def test_chooses_optimal_segmentation_over_greedy():
    pieces = {
        "▁": -1.0,
        "a": -5.0,
        "b": -5.0,
        "c": -9.0,
        "▁ab": -2.0,
        "▁a": -3.0,
        "bc": -3.0,
    }
    model = PieceModel(dict(enumerate(pieces.items(), start=256)), range(256))
    assert encode_texts(model, ["abc", "ab", "aé"]) == [
        [261, 262],
        [260],
        [261, 0xC3, 0xA9],
    ]


def test_unigram_ids_match_sentencepiece(tmp_path):
    rng = Random(1)
    # Multiples of 0.25 sum without rounding error and produce many ties.
    pieces = {
        "".join(rng.choices("▁abcé語", k=rng.randint(1, 4))): -rng.randint(4, 40) / 4
        for _ in range(150)
    }
    pieces.pop("語", None)
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(pieces | {"▁": -3.25}))
    texts = [
        "".join(rng.choices("  abcé語z\n😀", k=rng.randint(0, 60))) for _ in range(400)
    ]
    assert encode_texts(PieceModel.load(str(path)), texts) == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)


def test_rejects_vocabulary_without_byte_fallback(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        serialize_unigram_model({"a": -1.5}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="no byte pieces"):
        PieceModel.load(str(tmp_path / "lossy.model"))


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a<s>"), min_size=1, max_size=4))
def test_any_text_round_trips_through_model_and_sentencepiece_decoders(texts):
    ids = public_model().encode(pa.array(texts, pa.string()))
    assert public_model().decode(ids).cast(pa.string()).to_pylist() == texts
    assert [
        public_library().decode(row) or "" for row in ids.to_lists().to_pylist()
    ] == texts


def test_rank_based_scores_give_piece_count_comparable_to_bpe():
    text = (
        generate_prose(Random(2), 2000, "bb")
        + " The patient was admitted with a fever."
    )
    assert len(encode_texts(public_model(), [text])[0]) <= 1.02 * len(
        public_library().encode(text)
    )


def test_edge_case_rows_round_trip_on_spark(spark):
    rows = [*enumerate(make_edge_case_texts()), (None, " twice "), (None, " twice ")]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows)), public_model(), verify=True
    )
    assert encoded_df.where("NOT lossless OR n_pieces != size(piece_ids)").isEmpty()
    decoded_df = decode_pieces(encoded_df, public_model()).drop(
        "piece_ids", "n_pieces", "lossless"
    )
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, text or "", None, None, *CONFLICTING_COLUMNS)
            for doc_id, text in rows
        ],
    )
    assert (
        collect_tuples(
            decode_pieces(
                encode_pieces(documents(spark, []), public_model()), public_model()
            )
        )
        == []
    )


def test_decode_skips_control_and_invalid_ids_and_replaces_malformed_utf8(spark):
    (word_id,), lead_byte_id = encode_texts(public_model(), ["the"])[
        0
    ], public_library().piece_to_id("<0xC3>")
    ids_df = make_df(
        spark,
        "piece_ids array<int>",
        [
            (None,),
            ([],),
            ([1, word_id, None, -4, 10**6, 2],),
            ([word_id, lead_byte_id],),
        ],
    )
    assert collect_tuples(decode_pieces(ids_df, public_model()).select("text")) == [
        ("",),
        ("",),
        ("the",),
        ("the�",),
    ]
