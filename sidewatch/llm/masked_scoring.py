"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), with a model trained on the corpus itself.

Each word that meets the minimum count gets its own token and network symbol, so the model grows with the vocabulary.
Rare and unseen words use their spelling class as their symbol and share its probability in proportion to their counts.
Those counts are bucketed by class and hash into `TOKEN_SPACE_SIZE` additional tokens, so every word maps to a token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sidewatch.llm.arrays import RaggedArray, distinct_hashes
from sidewatch.llm.spelling import NUM_CLASSES, SpellingClasses
from sidewatch.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    with_computed_columns,
)
from sidewatch.llm.window_network import (
    EMBEDDING_DIM,
    SymbolTree,
    WindowNetwork,
    aligned_copy,
    sample_masked_examples,
)
from sidewatch.llm.words import WHITESPACE, TokenizedBatch, split_words
from sidewatch.sources.scratch import materialize, release, scratch_scope

TOKEN_SPACE_SIZE = 2**22

_TOKENS_PER_CLASS = TOKEN_SPACE_SIZE // NUM_CLASSES
_COUNT_RANGES = 64
_SLICES_PER_COUNT = 32
_BLOCK_ROWS = 2**12
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the masked model.

    Each epoch is one pass over the distinct texts and predicts every token unless `mask_rate` is lowered. Texts are
    partitioned into shards of about `shard_tokens` tokens. Each task trains a network replica on one shard, and the
    replicas are averaged `syncs` times per epoch. Shards and masks are derived from the text hashes and `seed`, so
    the model does not depend on how the input is partitioned. A word needs `min_count` occurrences for its own symbol.
    """

    epochs: int = 1
    syncs: int = 3
    mask_rate: float = 1.0
    shard_tokens: int = 2**21
    batch_size: int = 512
    learning_rate: float = 0.01
    seed: int = 0
    min_count: int = 5


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The sorted `hashes` of in-vocabulary words, and the `spelling` classes that cover all words."""

    hashes: np.ndarray
    spelling: SpellingClasses

    def tokens_of(self, texts: pa.Array) -> RaggedArray:
        """Tokenize on ASCII whitespace, lowercasing A-Z. Token ids below `TOKEN_SPACE_SIZE` are for rare words."""
        words = split_words(texts, WHITESPACE)
        hashes, word_positions, inverse = distinct_hashes(words.hashes.values)
        vocab_idx = np.searchsorted(self.hashes, hashes)
        in_vocab = vocab_idx < len(self.hashes)
        in_vocab[in_vocab] = self.hashes[vocab_idx[in_vocab]] == hashes[in_vocab]
        tokens = TOKEN_SPACE_SIZE + vocab_idx
        rare_idx = np.flatnonzero(~in_vocab)
        classes = self.spelling.of(_word_bytes_at(words, word_positions[rare_idx]))
        tokens[rare_idx] = (
            classes * _TOKENS_PER_CLASS
            + hashes[rare_idx].view(np.int64) % _TOKENS_PER_CLASS
        )
        return RaggedArray(tokens[inverse], words.hashes.offsets)


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """The network's `tree` and `weights`, and the log probability of each token given its symbol."""

    vocabulary: Vocabulary
    tree: SymbolTree
    weights: np.ndarray
    log_shares: np.ndarray

    def score(self, texts: pa.Array) -> Columns:
        """Compute the columns that `score_documents` adds."""
        tokens = self.vocabulary.tokens_of(texts)
        network = WindowNetwork(self.tree, self.weights)
        symbol_log_probs = network.log_probabilities(
            RaggedArray(tokens_to_symbols(tokens.values), tokens.offsets)
        )
        log_likelihoods = tokens.sums(symbol_log_probs + self.log_shares[tokens.values])
        lengths = tokens.lengths
        perplexities = pa.array(
            np.exp(-log_likelihoods / np.maximum(lengths, 1)), mask=lengths == 0
        )
        return {
            "n_tokens": lengths,
            "pseudo_log_likelihood": log_likelihoods,
            "pseudo_perplexity": perplexities,
        }


@scratch_scope()
def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count tokens in every `text` and train on the distinct texts. An empty corpus gives a uniform distribution."""
    texts_df = docs.select(col("text").alias("text"))
    sc = docs.sparkSession.sparkContext
    words_df = materialize(_count_words(texts_df), "words")
    vocabulary, word_counts, classes = _learn_vocabulary(words_df, training)
    vocabulary_bc = sc.broadcast(vocabulary)
    counts = _count_tokens(
        words_df.where(col("count") < training.min_count), vocabulary_bc
    ).reshape(NUM_CLASSES, -1)
    counts += (words_df.where(col("count") == 1).count() + 1) / TOKEN_SPACE_SIZE
    release(words_df)
    class_counts = counts.sum(axis=1)
    log_shares = np.pad(
        np.log(counts / class_counts[:, None], dtype=np.float32).reshape(-1),
        (0, len(word_counts)),
    )
    tree = SymbolTree.of(
        np.append(class_counts, word_counts), np.append(np.arange(NUM_CLASSES), classes)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens = vocabulary_bc.value.tokens_of(batch["text"])
        symbols = RaggedArray(tokens_to_symbols(tokens.values), tokens.offsets)
        return {
            "text_hash": batch["text_hash"],
            "n_tokens": tokens.lengths,
            "symbols": symbols.to_binary(),
        }

    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    encoded_df = map_slices(
        hashed_df, encode_batch, "text_hash bigint, n_tokens bigint, symbols binary"
    )
    corpus_df = materialize(encoded_df.distinct(), "symbols")
    n_shards = math.ceil(
        (corpus_df.agg(F.sum("n_tokens")).first()[0] or 1)
        / training.syncs
        / training.shard_tokens
    )
    weights = WindowNetwork.untrained(tree, training.seed).weights
    for sync_round in range(training.epochs * training.syncs):
        network_bc = sc.broadcast((tree, weights))
        _apply_mean_updates(
            weights,
            _train_shards(corpus_df, network_bc, sync_round, n_shards, training),
        )
        network_bc.destroy()
    return MaskedModel(vocabulary, tree, weights, log_shares)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add columns scoring how well `model` predicts each token of the full `text` from its left and right context.

    `pseudo_log_likelihood` is the sum of the `n_tokens` natural log probabilities, and `pseudo_perplexity` is the
    exponential of their negative mean (lower is more predictable). A null or blank text has a sum of 0 and a null
    perplexity. Rows are scored independently, and output columns overwrite existing columns of the same name.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "n_tokens bigint, pseudo_log_likelihood double, pseudo_perplexity double"
    return with_computed_columns(
        docs, col("text"), lambda texts: model_bc.value.score(texts), schema
    )


def tokens_to_symbols(tokens: np.ndarray) -> np.ndarray:
    """Map token ids to symbol ids. Rare-word classes come first, followed by the vocabulary words."""
    return np.where(
        tokens < TOKEN_SPACE_SIZE,
        tokens // _TOKENS_PER_CLASS,
        tokens - TOKEN_SPACE_SIZE + NUM_CLASSES,
    ).astype(np.uint32)


def _word_bytes_at(words: TokenizedBatch, positions: np.ndarray) -> pa.Array:
    return words.passages(positions, positions).view(pa.binary())


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Return the `count` of each `word`. Tasks pre-aggregate several slices at a time before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = split_words(batch["text"], WHITESPACE)
        _, word_positions, inverse = distinct_hashes(words.hashes.values)
        return pa.table(
            {
                "word": _word_bytes_at(words, word_positions),
                "count": np.bincount(inverse),
            }
        )

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        while tables := [
            count_batch(batch) for batch in islice(slices, _SLICES_PER_COUNT)
        ]:
            totals = (
                pa.concat_tables(tables)
                .group_by("word", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from (
                {"word": batch["word"], "count": batch["count_sum"]}
                for batch in totals.to_batches()
            )

    return (
        map_partitions(texts_df, count_partition, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _learn_vocabulary(
    words_df: DataFrame, training: TrainingConfig
) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Build the vocabulary and return it with the count and spelling class of each of its words."""
    frequent_df = words_df.where(col("count") >= training.min_count)

    def add_hashes(batch: pa.RecordBatch) -> Columns:
        hashes = split_words(batch["word"], WHITESPACE).hashes.values
        return {
            "word": batch["word"],
            "count": batch["count"],
            "hash": hashes.view(np.int64),
        }

    table = map_slices(
        frequent_df, add_hashes, "word binary, count bigint, hash bigint"
    ).toArrow()
    table = table.take(np.argsort(table["hash"].to_numpy().view(np.uint64)))
    vocab_words = table["word"].combine_chunks()
    spelling = SpellingClasses.learn(vocab_words, training.seed)
    return (
        Vocabulary(table["hash"].to_numpy().view(np.uint64), spelling),
        table["count"].to_numpy(),
        spelling.of(vocab_words),
    )


def _count_tokens(
    rare_words_df: DataFrame, vocabulary_bc: Broadcast[Vocabulary]
) -> np.ndarray:
    """Count rare-word tokens per partition, then merge the partial counts by token id range."""
    schema = "part int, tokens array<int>, counts array<bigint>"

    def split_by_range(counts: np.ndarray) -> Iterator[Columns]:
        token_ids = np.flatnonzero(counts)
        range_ids, range_starts = np.unique(
            token_ids // (TOKEN_SPACE_SIZE // _COUNT_RANGES), return_index=True
        )
        lists = [
            RaggedArray(values, np.append(range_starts, len(token_ids))).to_lists()
            for values in (token_ids, counts[token_ids])
        ]
        yield {"part": range_ids, "tokens": lists[0], "counts": lists[1]}

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(TOKEN_SPACE_SIZE, np.int64)
        for batch in slices:
            np.add.at(
                counts,
                vocabulary_bc.value.tokens_of(batch["word"]).values,
                batch["count"].to_numpy(),
            )
        return split_by_range(counts)

    def merge_counts(slices: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TOKEN_SPACE_SIZE, np.int64)
        for batch in slices:
            np.add.at(
                counts,
                RaggedArray.of_lists(batch["tokens"]).values,
                RaggedArray.of_lists(batch["counts"]).values,
            )
        return counts

    partial_counts_df = map_partitions(
        rare_words_df, count_partition, schema
    ).repartition("part")
    totals_df = map_partitions(
        partial_counts_df, lambda slices: split_by_range(merge_counts(slices)), schema
    )
    return merge_counts(totals_df.toArrow().to_batches()).astype(np.float64)


def _train_shards(
    corpus_df: DataFrame,
    network_bc: Broadcast,
    sync_round: int,
    n_shards: int,
    training: TrainingConfig,
) -> DataFrame:
    """Train a replica on each shard of this sync round's corpus split and return the weight deltas.

    Deltas are serialized in half precision, as they would otherwise take several times the space of the texts.
    """
    epoch, split_idx = divmod(sync_round, training.syncs)
    learning_rate = training.learning_rate * (
        1 - sync_round / (training.epochs * training.syncs)
    )

    def train_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tree, weights = network_bc.value
        network = WindowNetwork(tree, aligned_copy(weights))
        n_examples = network.train(_minibatches(slices, training), learning_rate)
        for block_idx, (before, after) in enumerate(
            zip(_blocks(weights), _blocks(network.weights))
        ):
            if (changed := (before != after).any(axis=1)).any():
                deltas = (after - before)[changed].astype(np.float16).tobytes()
                yield {
                    "block": [block_idx],
                    "seen": [n_examples],
                    "changed": [changed.tobytes()],
                    "moves": [deltas],
                }

    keyed_df = corpus_df.select(
        xxhash64("text_hash", lit(epoch), lit(training.seed)).alias("draw"), "symbols"
    )
    shard_id = pmod(xxhash64("draw"), lit(n_shards)).cast("int")
    sharded_df = keyed_df.where(
        pmod("draw", lit(training.syncs)) == split_idx
    ).repartitionById(n_shards, shard_id)
    schema = "block int, seen bigint, changed binary, moves binary"
    return map_partitions(
        sharded_df.sortWithinPartitions("draw"), train_partition, schema
    )


def _apply_mean_updates(weights: np.ndarray, updates_df: DataFrame) -> None:
    """Add the mean delta to each weight row, averaging only replicas that changed it to avoid diluting rare words."""

    def decode_update(update: Columns) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(np.frombuffer(update["changed"], bool))
        return rows, np.frombuffer(update["moves"], np.float16).reshape(
            -1, EMBEDDING_DIM
        )

    def average_updates(slices: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block_idx, group in groupby(
            (row for batch in slices for row in batch.to_pylist()),
            lambda row: row["block"],
        ):
            weighted_sum = np.zeros((_BLOCK_ROWS, EMBEDDING_DIM))
            n_examples = np.zeros(_BLOCK_ROWS)
            for update in group:
                rows, deltas = decode_update(update)
                weighted_sum[rows] += deltas * np.float64(update["seen"])
                n_examples[rows] += update["seen"]
            mean_deltas = (
                weighted_sum[n_examples > 0] / n_examples[n_examples > 0, None]
            ).astype(np.float16)
            yield {
                "block": [block_idx],
                "changed": [(n_examples > 0).tobytes()],
                "moves": [mean_deltas.tobytes()],
            }

    blocks = _blocks(weights)
    by_block_df = updates_df.repartition(
        math.ceil(len(blocks) / _BLOCKS_PER_TASK), "block"
    ).sortWithinPartitions("block")
    mean_updates = map_partitions(
        by_block_df, average_updates, "block int, changed binary, moves binary"
    ).toArrow()
    for mean_update in (
        row for batch in mean_updates.to_batches(1) for row in batch.to_pylist()
    ):
        rows, deltas = decode_update(mean_update)
        blocks[mean_update["block"]][rows] += deltas


def _blocks(weights: np.ndarray) -> list[np.ndarray]:
    rows = weights.reshape(-1, EMBEDDING_DIM)
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def _minibatches(
    slices: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slices:
        rng = np.random.default_rng(abs(batch["draw"][0].as_py()))
        contexts, targets = sample_masked_examples(
            RaggedArray.of_bytes(batch["symbols"], np.uint32), training.mask_rate, rng
        )
        if n_steps := math.ceil(len(targets) / training.batch_size):
            yield from zip(
                np.array_split(contexts, n_steps), np.array_split(targets, n_steps)
            )
