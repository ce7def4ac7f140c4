"""A small NumPy network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a hierarchical softmax:
symbols are the leaves of a tree, and one softmax per level predicts first the symbol's class, then its position within
the class. Each non-root node applies its own gates to the hidden units. The branching factor grows roughly as the cube
root of the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from sidewatch.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

TREE_DEPTH = 4
CONTEXT_RADIUS = 2
EMBEDDING_DIM = 16
HIDDEN_DIM = 32

# Padding maps to the last row of the embedding table.
_PAD_SYMBOL = -1
_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_SCORING_BATCH_SIZE = 512
# The hidden layer's matmul is three times faster in blocks of this many rows.
_MATMUL_BLOCK_ROWS = 128
# Clip logits so that their exponentials stay within float32 range.
_MAX_LOGIT = 30.0
_CACHE_LINE_BYTES = 64
_SHARED_LAYERS = ("hidden", "hidden_bias", "output")

# Adam decay rates and epsilon, and Adagrad's initial learning rate as a multiple of Adam's.
_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-6
_ADAGRAD_RATE = 10


@dataclass(frozen=True, eq=False)
class SymbolTree:
    """The tree of the hierarchical softmax.

    The base-`width` digits of a symbol's code, least significant first, give its branch at each level. `priors` holds
    each branch's fraction of its node's total count.
    """

    codes: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, classes: np.ndarray) -> SymbolTree:
        """Build a tree with one leaf per symbol. A class's most frequent symbols split directly below its node."""
        class_sizes = np.bincount(classes)
        width = max(
            len(class_sizes), int(class_sizes.max() ** (1 / (TREE_DEPTH - 1))) + 1
        )
        ranks = np.empty(len(counts), np.int64)
        ranks[np.lexsort((-counts, classes))] = concat_ranges(
            np.zeros_like(class_sizes), class_sizes
        )
        codes, priors = classes + width * ranks, []
        for level in range(1, TREE_DEPTH + 1):
            level_priors = (
                np.bincount(codes % width**level, counts, width**level)
                .reshape(width, -1)
                .T
            )
            level_priors /= np.maximum(
                level_priors.sum(axis=1, keepdims=True), np.finfo(float).tiny
            )
            priors.append(np.ascontiguousarray(level_priors, np.float32))
        return cls(codes, np.concatenate(priors))

    @property
    def width(self) -> int:
        """The branching factor of the tree."""
        return self.priors.shape[1]

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's ancestor nodes and the branch taken at each, with one row per level."""
        edge_indices = np.ascontiguousarray(self._ways.take(symbols, axis=0).T)
        nodes = edge_indices // self.width
        return nodes.astype(np.int64), (edge_indices - nodes * self.width).astype(
            np.int64
        )

    @cached_property
    def _ways(self) -> np.ndarray:
        """The flat index into `priors` of the branch taken, for each symbol and level."""
        edge_indices = np.empty(
            (len(self.codes), TREE_DEPTH), np.min_scalar_type(self.priors.size)
        )
        quotient, node = self.codes, 0
        for level in range(TREE_DEPTH):
            quotient, branch = np.divmod(quotient, self.width)
            edge_indices[:, level] = node * self.width + branch
            node = node + (branch + 1) * self.width**level
        return edge_indices


class _Workspace(NamedTuple):
    """Preallocated buffers with one row per example, reused across batches and levels to stay in the CPU cache."""

    inputs: np.ndarray
    hidden: np.ndarray
    gates: np.ndarray
    gated: np.ndarray
    odds: np.ndarray
    hidden_errors: np.ndarray
    gate_errors: np.ndarray
    priors: np.ndarray
    root_priors: np.ndarray

    @classmethod
    def of(cls, rows: int, tree: SymbolTree, dtype: np.dtype) -> _Workspace:
        """Allocate buffers for `rows` examples."""
        dims = (
            len(_CONTEXT_OFFSETS) * EMBEDDING_DIM,
            HIDDEN_DIM,
            HIDDEN_DIM,
            HIDDEN_DIM,
            tree.width,
            HIDDEN_DIM,
            (TREE_DEPTH - 1) * HIDDEN_DIM,
        )
        priors = (
            aligned_copy(np.tile(tree.priors[0], rows)).reshape(rows, -1)
            for _ in range(2)
        )
        return cls(
            *(_allocate_aligned(rows * dim, dtype).reshape(rows, dim) for dim in dims),
            *priors,
        )


class WindowNetwork:
    """A masked-symbol model over a fixed context window.

    The layers are views into one flat `weights` vector so that networks can be averaged. Training updates it in place.
    """

    def __init__(self, tree: SymbolTree, weights: np.ndarray) -> None:
        self.tree, self.weights = tree, weights
        self._layers = _split_into_layers(tree, weights)
        self._ones = np.ones(tree.width, weights.dtype)
        self._room = self._work = _Workspace.of(
            _SCORING_BATCH_SIZE, tree, weights.dtype
        )

    @classmethod
    def untrained(cls, tree: SymbolTree, seed: int = 0) -> WindowNetwork:
        """Initialise a network that predicts unigram frequencies. Embeddings in the same class start close together."""
        rng = np.random.default_rng(seed)
        shapes = _layer_shapes(tree)
        network = cls(tree, np.zeros(sum(map(math.prod, shapes.values())), np.float32))
        layers = network._layers
        class_embeddings = rng.normal(0, 0.1, (tree.width, EMBEDDING_DIM)).astype(
            np.float32
        )
        rng.standard_normal(dtype=np.float32, out=layers["embeddings"])
        layers["embeddings"] *= 0.03
        layers["embeddings"][:-1] += class_embeddings[tree.codes % tree.width]
        layers["hidden"][:] = rng.normal(
            0, shapes["hidden"][0] ** -0.5, shapes["hidden"]
        )
        layers["gates"][:] = 1
        return network

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the log probability of each symbol in `texts` given its context."""
        padded, positions = _pad_texts(texts)
        log_probs = np.empty(len(positions), self.weights.dtype)
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = positions[start : start + _SCORING_BATCH_SIZE]
            nodes, target_indices = self._paths(padded[batch])
            workspace = self._read(padded[batch[:, None] + _CONTEXT_OFFSETS])
            probs = np.empty(nodes.shape, log_probs.dtype)
            for level in range(TREE_DEPTH):
                _, scores, totals = self._predict(workspace, level, nodes[level])
                np.divide(scores.take(target_indices[level]), totals, out=probs[level])
            log_probs[start : start + len(batch)] = np.log(probs).sum(axis=0)
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of `targets`, in the same layout as `weights`."""
        gradient = np.zeros_like(self.weights)
        layers, (dense, sparse) = _split_into_layers(
            self.tree, gradient
        ), self._gradients(contexts, targets)
        for name, grads in dense.items():
            layers[name][:] = grads
        for name, (rows, grads) in sparse.items():
            _scatter_add_rows(layers[name], rows, grads)
        return gradient

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Run one optimiser step per batch of contexts and targets, and return the number of examples processed.

        Shared layers use Adam. Embeddings and gates use row-wise Adagrad, so a step updates only the rows it used.
        """
        layers, num_examples = self._layers, 0
        offsets = lengths_to_offsets(
            np.array([layers[name].size for name in _SHARED_LAYERS])
        )
        first_moment, second_moment = np.zeros((2, offsets[-1]), np.float32)
        sum_squares = {
            name: np.zeros(len(layers[name]), self.weights.dtype)
            for name in ("embeddings", "gates")
        }
        for step, (contexts, targets) in enumerate(batches, start=1):
            dense, sparse = self._gradients(contexts, targets)
            step_size = (
                learning_rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _DECAY**step)
            )
            # The small constant stops the moments of unused branches from decaying to subnormal floats, which are slow.
            gradient = (
                np.concatenate([dense[name] for name in _SHARED_LAYERS], axis=None)
                + 1e-12
            )
            first_moment += (1 - _DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            updates = step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
            for name, start, end in zip(_SHARED_LAYERS, offsets, offsets[1:]):
                layers[name] -= updates[start:end].reshape(layers[name].shape)
            for name, (rows, grads) in sparse.items():
                np.add.at(
                    sum_squares[name],
                    rows,
                    np.einsum("ij,ij->i", grads, grads) / grads.shape[1],
                )
                _scale_rows(
                    grads,
                    -_ADAGRAD_RATE
                    * learning_rate
                    / (np.sqrt(sum_squares[name].take(rows)) + _EPSILON),
                )
                _scatter_add_rows(layers[name], rows, grads)
            num_examples += len(targets)
        return num_examples

    def _gradients(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[dict, dict]:
        """Return dense gradients for the shared layers and sparse gradients for the embeddings and gates.

        A sparse gradient is a pair of the row indices looked up and the gradient for each lookup.
        """
        layers, (nodes, target_indices), workspace = (
            self._layers,
            self._paths(targets),
            self._read(contexts),
        )
        hidden = workspace.hidden
        hidden_grads = workspace.hidden_errors
        gate_grads = workspace.gate_errors.reshape(TREE_DEPTH - 1, -1, HIDDEN_DIM)
        output_grads = np.empty_like(layers["output"])
        output_t = np.ascontiguousarray(layers["output"].transpose(0, 2, 1))
        for level in range(TREE_DEPTH):
            gated, logit_grads, totals = self._predict(workspace, level, nodes[level])
            _scale_rows(logit_grads, 1 / (totals * len(targets)))
            np.subtract.at(
                logit_grads.reshape(-1),
                target_indices[level],
                logit_grads.dtype.type(1 / len(targets)),
            )
            np.matmul(gated.T, logit_grads, out=output_grads[level])
            gated_grads = np.matmul(
                logit_grads,
                output_t[level],
                out=workspace.gated if level else hidden_grads,
            )
            if level:
                np.multiply(gated_grads, hidden, out=gate_grads[level - 1])
                hidden_grads += np.multiply(
                    workspace.gates, gated_grads, out=workspace.gates
                )
        hidden_grads *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        dense = {
            "hidden": workspace.inputs.T @ hidden_grads,
            "hidden_bias": np.einsum("ij->j", hidden_grads),
        }
        input_grads = np.matmul(hidden_grads, layers["hidden"].T, out=workspace.inputs)
        sparse = {
            "embeddings": (
                contexts.reshape(-1),
                input_grads.reshape(-1, EMBEDDING_DIM),
            ),
            "gates": (nodes[1:].reshape(-1) - 1, gate_grads.reshape(-1, HIDDEN_DIM)),
        }
        return dense | {"output": output_grads}, sparse

    def _read(self, contexts: np.ndarray) -> _Workspace:
        """Encode `contexts` and return the workspace with `inputs` and `hidden` set. The next call overwrites it."""
        if len(contexts) > len(self._room.inputs):
            self._room = _Workspace.of(len(contexts), self.tree, self.weights.dtype)
        if len(contexts) != len(self._work.inputs):
            self._work = _Workspace(*(buffer[: len(contexts)] for buffer in self._room))
        layers, workspace = self._layers, self._work
        _take_rows(
            layers["embeddings"],
            contexts.reshape(-1),
            workspace.inputs.reshape(-1, EMBEDDING_DIM),
        )
        for start in range(0, len(contexts), _MATMUL_BLOCK_ROWS):
            block = slice(start, start + _MATMUL_BLOCK_ROWS)
            np.matmul(
                workspace.inputs[block], layers["hidden"], out=workspace.hidden[block]
            )
        np.tanh(
            np.add(workspace.hidden, layers["hidden_bias"], out=workspace.hidden),
            out=workspace.hidden,
        )
        return workspace

    def _predict(
        self, workspace: _Workspace, level: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each example's gated activations, unnormalised branch scores and their sum. The root has no gates."""
        gated = workspace.hidden
        if level:
            gated = np.multiply(
                _take_rows(self._layers["gates"], nodes - 1, workspace.gates),
                gated,
                out=workspace.gated,
            )
        scores = np.matmul(gated, self._layers["output"][level], out=workspace.odds)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= (
            _take_rows(self.tree.priors, nodes, workspace.priors)
            if level
            else workspace.root_priors
        )
        return gated, scores, scores @ self._ones

    def _paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per level, each symbol's ancestor node and the flat index of its branch in that level's scores."""
        nodes, branches = self.tree.paths(symbols)
        return nodes, branches + np.arange(len(symbols)) * self.tree.width


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy of `weights`, so that no embedding spans two cache lines."""
    aligned = _allocate_aligned(len(weights), weights.dtype)
    aligned[:] = weights
    return aligned


def sample_masked_examples(
    texts: RaggedArray, mask_rate: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample positions with probability `mask_rate` and return their contexts and target symbols in random order."""
    padded, positions = _pad_texts(texts)
    masked_positions = rng.permutation(
        positions[rng.random(len(positions)) < mask_rate]
    )
    return (
        padded[masked_positions[:, None] + _CONTEXT_OFFSETS],
        padded[masked_positions],
    )


def _pad_texts(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so that no window spans two texts. Return the padded symbols and the non-padding positions."""
    padded = np.insert(
        texts.values.astype(np.int64),
        np.repeat(texts.offsets, CONTEXT_RADIUS),
        _PAD_SYMBOL,
    )
    return padded, concat_ranges(
        texts.offsets[:-1] + CONTEXT_RADIUS * np.arange(1, len(texts) + 1),
        texts.lengths,
    )


def _allocate_aligned(size: int, dtype: np.dtype) -> np.ndarray:
    buffer = np.empty(size + _CACHE_LINE_BYTES, dtype.type)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][:size]


def _take_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather `rows` of `table` into `out`. Wrap mode avoids the temporary copy that `take` makes by default."""
    return table.take(rows, axis=0, out=out, mode="wrap")


def _scale_rows(values: np.ndarray, factors: np.ndarray) -> None:
    """Scale each row in place. Repeating the factors is faster than broadcasting them over short rows."""
    values *= factors.repeat(values.shape[1]).reshape(values.shape)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `rows` of `table` in place. Rows may repeat. A complex view adds two elements at a time."""
    complex_dtype = np.result_type(table, np.complex64)
    width = table.shape[1] // 2
    flat_indices = (rows * width).repeat(width)
    flat_indices += _column_indices(width, 1 << len(rows).bit_length())[
        : len(flat_indices)
    ]
    np.add.at(
        table.reshape(-1).view(complex_dtype),
        flat_indices,
        values.reshape(-1).view(complex_dtype),
    )


@lru_cache(maxsize=32)
def _column_indices(width: int, rows: int) -> np.ndarray:
    return np.tile(np.arange(width), rows)


def _layer_shapes(tree: SymbolTree) -> dict[str, tuple[int, ...]]:
    return {
        "embeddings": (len(tree.codes) + 1, EMBEDDING_DIM),
        "hidden": (len(_CONTEXT_OFFSETS) * EMBEDDING_DIM, HIDDEN_DIM),
        "hidden_bias": (HIDDEN_DIM,),
        "gates": (len(tree.priors) - 1, HIDDEN_DIM),
        "output": (TREE_DEPTH, HIDDEN_DIM, tree.width),
    }


def _split_into_layers(tree: SymbolTree, weights: np.ndarray) -> dict[str, np.ndarray]:
    shapes = _layer_shapes(tree)
    offsets = lengths_to_offsets(
        np.array([math.prod(shape) for shape in shapes.values()])
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(shapes.items(), np.split(weights, offsets[1:-1]))
    }
