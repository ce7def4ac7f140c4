"""Test Huffman codes against exhaustive search and token files against the reference tokenizer's IDs."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate, combinations_with_replacement
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sidewatch.llm import tokenizing
from sidewatch.llm.arrays import RaggedArray
from sidewatch.llm.huffman import MAX_CODE_LENGTH, HuffmanCode, code_lengths
from sidewatch.llm.queries import WORD_VOCABULARY
from sidewatch.llm.tables import tokenizer_file
from sidewatch.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import (
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 1000), min_size=1, max_size=8),
    st.integers(3, 6),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    feasible_lengths = [
        candidate
        for candidate in combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(Fraction(1, 2**length) for length in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(sorted(lengths[1:])) in feasible_lengths
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in feasible_lengths
    )


def test_rejects_too_many_ids_for_max_code_length():
    with pytest.raises(ValueError, match="9 ids within 3 bits"):
        code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]), block_ids=2)
    payloads, checkpoints = code.encode(
        RaggedArray.of_lengths(np.array([0, 1, 3, 4, 4]), np.array([5]))
    )
    assert payloads.values.tolist() == [0b110_0_111_1, 0b0_10_00000]
    assert checkpoints.values.tolist() == [0, 4, 9]
    assert code.decode(
        payloads, RaggedArray.of_lengths(np.array([4]), [1]), np.array([2])
    ).values.tolist() == [3, 4]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=50), min_size=1, max_size=5
    ),
    st.sampled_from([6, 11, MAX_CODE_LENGTH]),
    st.integers(1, 20),
)
def test_huffman_round_trip_preserves_ids(rows, max_bits, ids_per_block):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits), ids_per_block)
    ids = RaggedArray.of_lists(pa.array(rows))
    assert code.lengths.max() == max_bits
    assert code.decode(*code.encode(ids), ids.lengths).to_lists().to_pylist() == rows


@pytest.mark.parametrize(
    ("vocabulary", "by_word"), [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, vocabulary, by_word):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    rng = Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    encoder = tokenizing.TextEncoder(tokenizer)
    assert encoder.by_word == by_word
    fragments = [
        *"aeΣİßǅ1..,'s語😀́̌̈́  \x1c\x85\x00\t\n\r\v    ",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(
            pa.array(["skipped", *texts, None])[1:]
        ).to_lists().to_pylist() == [*expected, []]


def test_token_files_contain_every_document_in_order(spark, tmp_path):
    rng = Random(2)
    path = str(tmp_path / "tokens")
    vocabulary_path = tokenizer_file(WORD_VOCABULARY)
    texts = make_edge_case_texts() + [
        generate_prose(rng, rng.randint(10, 300)) for _ in range(60)
    ]
    rows = [
        *zip(sorted(rng.sample(range(-50, 500), len(texts))), texts),
        *[(2**40, "again")] * 40,
        (None, "last"),
    ]
    write_token_files(
        with_conflicting_columns(documents(spark, rng.sample(rows, len(rows)))),
        path,
        vocabulary_path,
        1,
        n_files=6,
    )

    tokenizer = Tokenizer.from_file(vocabulary_path)
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = [0, *accumulate(map(len, encoded_docs))]
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert collect_tuples(read_token_files(spark, path).orderBy("start")) == expected

    part_tables = [pq.read_table(file) for file in sorted(Path(path).glob("*.parquet"))]
    assert len(part_tables) == 6 and max(map(len, part_tables)) < 30
    assert pa.concat_tables(part_tables)["start"].to_pylist() == offsets[:-1]
    assert (
        sum(map(len, pa.concat_tables(part_tables)["payload"].to_pylist()))
        < offsets[-1]
    )
    assert "GreaterThan(start,9)" in get_physical_plan(
        read_token_files(spark, path).where("start > 9")
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, []), path, vocabulary_path, 1)


@pytest.mark.parametrize("rows", [[], [(5, None)]])
def test_handles_missing_files_empty_input_and_null_text(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, rows),
        f"{tmp_path}/tokens",
        tokenizer_file(WORD_VOCABULARY),
        70_000,
    )
    expected = [(5, 0, 1, (70_000).to_bytes(4, "little"))] * len(rows)
    assert collect_tuples(read_token_files(spark, f"{tmp_path}/tokens")) == expected
