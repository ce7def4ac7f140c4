"""Store a corpus as compressed token ids, sorted and indexed by offset so that a training job can seek into it.

A token folder contains Parquet files. Both the file names and the rows within each file follow ascending `doc_id`:

    doc_id       the document id
    start        the global token offset: the number of tokens in all preceding documents
    n_tokens     the number of tokens in the document, including the end id
    payload      the Huffman-coded ids, most significant bit first, zero-padded to a byte boundary
    checkpoints  the bit offset in `payload` of each block of `block_ids` ids; blocks decode independently

`_code.json` stores `block_ids` and the canonical code length of each id. It is written last, so a folder without
it is incomplete. Using Parquet as the container makes the write atomic on any file system, and lets readers skip to a
range of documents or offsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from sidewatch.functions.literals import collection_literal
from sidewatch.llm.arrays import RaggedArray
from sidewatch.llm.huffman import HuffmanCode, code_lengths
from sidewatch.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    with_computed_columns,
)
from sidewatch.llm.tokenizing import encoder_for
from sidewatch.operators.sizing import get_shuffle_partitions
from sidewatch.sources import files
from sidewatch.sources.scratch import materialize, scratch_scope

MAX_CODE_BITS = 18
BLOCK_IDS = 128

_CODE_METADATA_FILE = "_code.json"
_TOKEN_FILE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, payload binary, checkpoints array<bigint>"
_TEXT_SLICE_SIZE = 2**23
_PAYLOAD_SLICE_SIZE = 2**19


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    n_files: int | None = None,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize the full `text` of every row in `docs`, append `end_id`, and write a new token folder at `path`.

    The Huffman code is built from corpus-wide id counts. Texts are tokenized once, and only compressed ids are shuffled.
    Writes about `n_files` files, by default one per shuffle partition. Raises if `path` already exists.

    Null text is treated as empty and produces only the end id. Every row is written, including duplicates. Rows with a
    null `doc_id` sort last, and ties on `doc_id` are broken by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id) + 1
    )
    id_type = np.min_scalar_type(vocab_size - 1)
    tokens = _tokenize(docs, tokenizer_json, end_id, id_type)
    codec = HuffmanCode(
        code_lengths(_count_ids(tokens, vocab_size, id_type), max_code_bits), block_ids
    )
    lower_bounds, file_offsets = _plan_files(
        tokens, n_files or get_shuffle_partitions(docs)
    )

    def compress(batch: pa.RecordBatch) -> Columns:
        payloads, checkpoints = codec.encode(
            RaggedArray.of_bytes(batch["ids"], id_type)
        )
        sort_keys = zip(*(field.to_pylist() for field in batch["place"].flatten()))
        return {
            "file": [
                bisect_right(lower_bounds, sort_key) - 1 for sort_key in sort_keys
            ],
            "place": batch["place"],
            "n_tokens": batch["n_tokens"],
            "payload": payloads.to_binary(),
            "checkpoints": checkpoints.to_lists(),
        }

    schema = f"file int, place {tokens.dtypes[0][1]}, n_tokens bigint, payload binary, checkpoints array<bigint>"
    partitioned = map_slices(tokens, compress, schema).repartitionById(
        max(len(lower_bounds), 1), "file"
    )
    running_window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (
        collection_literal(file_offsets, "array<bigint>")[col("file")]
        + F.sum("n_tokens").over(running_window)
        - col("n_tokens")
    )
    doc_id = when(~col("place.nameless"), col("place.doc_id"))
    partitioned.select(
        doc_id.alias("doc_id"),
        start.alias("start"),
        "n_tokens",
        "payload",
        "checkpoints",
    ).write.parquet(path)
    files.write_metadata(
        spark,
        files.join_path(path, _CODE_METADATA_FILE),
        {"lengths": codec.lengths.tolist(), "block_ids": block_ids},
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian unsigned 32-bit integers).

    Filters on the first three columns are pushed down to the scan, so only matching documents are decoded.
    """
    metadata = files.read_metadata(spark, files.join_path(path, _CODE_METADATA_FILE))
    if metadata is None:
        raise FileNotFoundError(f"There is no finished token folder at {path}")
    codec = HuffmanCode(**metadata)

    def decompress(rows: pa.Array) -> Columns:
        payloads, checkpoints, lengths = rows.flatten()
        ids = codec.decode(
            RaggedArray.of_bytes(payloads),
            RaggedArray.of_lists(checkpoints),
            lengths.to_numpy(),
        )
        return {
            "ids": RaggedArray(
                ids.values.astype("<u4", copy=False), ids.offsets
            ).to_binary()
        }

    df = spark.read.schema(_TOKEN_FILE_SCHEMA).parquet(path)
    encoded_col = struct("payload", "checkpoints", "n_tokens")
    return with_computed_columns(
        df, encoded_col, decompress, "ids binary", _PAYLOAD_SLICE_SIZE
    ).drop("payload", "checkpoints")


def _tokenize(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Materialize a scratch table with each row's token `ids` and its unique sort key, `place`."""

    def tokenize(texts: pa.Array) -> Columns:
        ids = encoder_for(tokenizer_json).encode(texts)
        terminated_ids = RaggedArray.of_lengths(
            np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id),
            ids.lengths + 1,
        )
        return {"n_tokens": terminated_ids.lengths, "ids": terminated_ids.to_binary()}

    sort_key = struct(
        col("doc_id").isNull().alias("nameless"),
        zeroifnull("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        monotonically_increasing_id().alias("row"),
    )
    texts = docs.select(sort_key.alias("place"), "text")
    tokens = with_computed_columns(
        texts,
        make_valid_utf8("text"),
        tokenize,
        "n_tokens bigint, ids binary",
        _TEXT_SLICE_SIZE,
    )
    return materialize(tokens.drop("text"), "tokens", compression="zstd")


def _count_ids(tokens: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in slices:
            partial_counts += np.bincount(
                RaggedArray.of_bytes(batch["ids"], id_type).values, minlength=vocab_size
            )
        yield {
            "id": np.flatnonzero(partial_counts),
            "n": partial_counts[partial_counts > 0],
        }

    totals = (
        map_partitions(tokens.select("ids"), count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _plan_files(tokens: DataFrame, n_files: int) -> tuple[list[tuple], list[int]]:
    """Compute each file's minimum sort key and starting token offset without reading the `ids` column."""
    partitioned = tokens.select("place", "n_tokens").repartitionByRange(
        n_files, "place"
    )
    partition_stats = (
        partitioned.groupBy(spark_partition_id())
        .agg(F.min("place"), F.sum("n_tokens"))
        .collect()
    )
    sorted_stats = sorted(
        (tuple(min_key), n_tokens) for _, min_key, n_tokens in partition_stats
    )
    return [min_key for min_key, _ in sorted_stats], [
        0,
        *accumulate(n_tokens for _, n_tokens in sorted_stats),
    ]
