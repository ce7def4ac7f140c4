"""SentencePiece unigram encoding (Kudo, 2018), which selects the segmentation with the highest total log score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from sidewatch.llm.arrays import RaggedArray
from sidewatch.llm.tasks import Columns, with_computed_columns
from sidewatch.llm.trie import DoubleArrayTrie

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A SentencePiece vocabulary with byte fallback. Text is not normalised, so encoding is lossless.

    A space marker in a piece matches a space, and each text is prefixed with one. A literal marker character in the
    input is encoded as bytes.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ) -> None:
        """Build the model from each id's (piece, log score) and the 256 byte ids. All other ids are control symbols."""
        bytes_by_id = {
            id_: piece.replace(SPACE_MARKER, " ").encode()
            for id_, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie.build(
            {piece_bytes: id_ for id_, piece_bytes in bytes_by_id.items()}
        )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._size = max([*pieces, *byte_ids]) + 1
        self._scores = np.zeros(self._size)
        self._scores[list(pieces)] = [score for _, score in pieces.values()]

        self._splits = np.ones((256, 256), bool)
        self._splits[:, _is_utf8_continuation(np.arange(256))] = False
        for pair in {
            pair
            for piece_bytes in bytes_by_id.values()
            for pair in pairwise(piece_bytes)
        }:
            self._splits[pair] = False

        bytes_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        self._spellings = RaggedArray.of_bytes(
            pa.array([bytes_by_id.get(id_, b"") for id_ in range(self._size + 1)])
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store ranks instead of log scores. These are converted to log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces to fall back on")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(is_special(id_) for is_special in special_checks)
        ]
        scores = np.array([processor.get_score(id_) for id_ in ids])
        if (scores == np.rint(scores)).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            {
                id_: (processor.id_to_piece(id_), score)
                for id_, score in zip(ids, scores)
            },
            byte_ids,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as piece ids.

        No piece can span a byte pair that never occurs in the vocabulary. Splitting at those pairs gives roughly
        word-sized chunks. Most are duplicates, so Viterbi runs only once per distinct chunk.
        """
        texts = texts.cast(pa.binary())
        prefixed = RaggedArray.of_bytes(
            pc.if_else(
                pc.equal(texts, b""), b"", pc.binary_replace_slice(texts, 0, 0, b" ")
            )
        )
        data = prefixed.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits.reshape(-1).take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[prefixed.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        ids = self._viterbi(RaggedArray.of_bytes(chunks.dictionary))
        return ids.take(chunks.indices.to_numpy()).merged(
            np.searchsorted(boundaries, prefixed.offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes and strip the space prefix. Control symbols and unknown ids are skipped."""
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < self._size), ids.values, self._size
        )
        piece_bytes = self._spellings.to_binary().take(lookup_ids)
        texts = RaggedArray.of_bytes(piece_bytes).merged(ids.offsets).to_binary()
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _viterbi(self, chunks: RaggedArray) -> RaggedArray:
        """Run Viterbi on all chunks at once, one byte position at a time. Ties prefer the longer final piece."""
        starts, ends, ids, scores = self._lattice(chunks)
        depth_dtype = np.min_scalar_type(chunks.lengths.max(initial=0))
        depths = (starts - chunks.offsets[chunks.owners[starts]]).astype(depth_dtype)
        depth_order = np.argsort(depths, kind="stable")
        bounds = np.flatnonzero(
            np.diff(depths[depth_order].astype(np.int64), prepend=-1, append=-1)
        )

        best_scores = np.full(len(chunks.values) + 1, -np.inf)
        backpointers = np.zeros(len(best_scores), np.int64)
        for low, high in pairwise(bounds):
            edges = depth_order[low:high]
            path_scores = scores[edges] + (best_scores[starts[edges]] if low else 0)
            improved = np.flatnonzero(path_scores > best_scores[ends[edges]])
            improved_ends = ends[edges[improved]]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                edges[improved],
            )

        is_end = np.zeros(len(best_scores), bool)
        chunk_starts = chunks.offsets[:-1]
        positions = chunks.offsets[1:]
        while len(positions):
            is_end[positions] = True
            positions = starts[backpointers[positions]]
            is_active = positions > chunk_starts
            chunk_starts = chunk_starts[is_active]
            positions = positions[is_active]
        best_paths = RaggedArray(backpointers[1:], chunks.offsets).where(is_end[1:])
        return RaggedArray(ids[best_paths.values], best_paths.offsets)

    def _lattice(self, chunks: RaggedArray) -> list[np.ndarray]:
        """Return the start, end, id and score of each matching piece, plus byte fallbacks for unknown characters."""
        data = chunks.values
        is_char_start = np.append(~_is_utf8_continuation(data), True)
        char_indices = np.cumsum(is_char_start) - 1
        in_vocabulary = np.zeros(char_indices[-1], bool)
        edges = []
        for length, starts, ids in self._trie.matches(
            data, chunks.remaining * is_char_start[:-1]
        ):
            edges.append((starts, starts + length, ids, self._scores[ids]))
            start_chars = char_indices[starts]
            in_vocabulary[
                start_chars[char_indices[starts + length] == start_chars + 1]
            ] = True
        fallback_positions = np.flatnonzero(~in_vocabulary[char_indices[:-1]])
        penalty = (self._scores.min() - UNKNOWN_PENALTY) * is_char_start[
            fallback_positions
        ]
        edges.append(
            (
                fallback_positions,
                fallback_positions + 1,
                self._byte_ids[data[fallback_positions]],
                penalty,
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode the full `text` of each row, adding `piece_ids` and their count, `n_pieces`.

    If `verify` is set, also add `lossless`, which indicates whether the ids decode to the original text. Null text is
    treated as empty and has no pieces. Rows are encoded independently. Output columns replace those of the same name.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        verification = (
            {
                "lossless": pc.equal(
                    model.decode(ids), texts.cast(pa.binary()).fill_null(b"")
                )
            }
            if verify
            else {}
        )
        return {"piece_ids": ids.to_lists(), "n_pieces": ids.lengths, **verification}

    schema = "piece_ids array<int>, n_pieces bigint" + (
        ", lossless boolean" if verify else ""
    )
    return with_computed_columns(docs, make_valid_utf8("text"), encode_batch, schema)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing one.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return {"text": model.decode(RaggedArray.of_lists(ids, missing=-1))}

    decoded = with_computed_columns(df, col("piece_ids"), decode_batch, "text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
