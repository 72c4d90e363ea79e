"""A small NumPy neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is a hierarchical softmax over a Huffman tree, so a token's
probability is exactly normalised and costs about ten dot products instead of one per vocabulary entry.
"""

import heapq
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np

from farelane.llm.arrays import lengths_to_offsets, is_run_start, owners, concat_ranges

_SCORING_BATCH_SIZE = 2048
_SORT_CHUNK_SIZE = 64 * _SCORING_BATCH_SIZE
_PATH_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 512
_BATCHES_PER_LAYOUT = 32
_MIN_LOG_ODDS = -30
_CACHE_LINE_BYTES = 64

# Pairwise summation: eight accumulators, and the order in which they are merged into the first.
_LANES = 8
_LANE_MERGES = ((0, 1), (2, 3), (4, 5), (6, 7), (0, 2), (4, 6), (0, 4))

Gradients = list[tuple[np.ndarray, np.ndarray]]


class WindowNetwork:
    """A context-window language model, initialised to the unigram distribution of ``token_counts``.

    Each example is a row of token IDs: ``radius`` tokens of left context, ``radius`` of right context, then the target.
    ID ``len(token_counts)`` marks a text boundary. All weights are stored in the flat ``parameters`` vector so that
    model replicas can be averaged.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        radius: int,
        embedding_dim: int,
        hidden_dim: int,
        seed: int,
    ):
        self.radius, self.edge = radius, len(token_counts)
        self._nodes, self._turns, path_offsets, log_odds = _build_huffman_paths(
            token_counts
        )
        self._starts = path_offsets[:-1]
        self._depths = np.diff(path_offsets)
        rng = np.random.default_rng(seed)
        input_dim = 2 * radius * embedding_dim
        layers = [
            rng.normal(0, 0.1, (len(token_counts) + 1, embedding_dim)),
            rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim)),
            rng.normal(0, 0.01, (len(log_odds), hidden_dim)),
            log_odds[:, None],
        ]
        self._shapes = [layer.shape for layer in layers]
        self.parameters = np.concatenate(
            [layer.ravel() for layer in layers], dtype=np.float32
        )

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each example's target token."""
        layers = self.layers(self.parameters)
        log_probs = np.empty(len(examples))
        for chunk_slice in _batch_slices(0, len(examples), _SORT_CHUNK_SIZE):
            chunk = examples[chunk_slice]
            hidden = [
                _compute_hidden_layer(layers, chunk[batch, :-1])[1]
                for batch in _batch_slices(0, len(chunk), _SCORING_BATCH_SIZE)
            ]
            log_probs[chunk_slice] = self._follow_paths(
                layers, np.concatenate(hidden), chunk[:, -1]
            )
        return log_probs

    def trained_on(self, examples: np.ndarray, learning_rate: float) -> np.ndarray:
        """Return the parameters after one AdaGrad epoch over the examples, without modifying the network."""
        parameters, sums_of_squares = _allocate_aligned_rows(
            2, len(self.parameters), self.parameters.dtype
        )
        parameters[:], sums_of_squares[:] = self.parameters, 1
        layers = self.layers(parameters)
        accumulators = self.layers(sums_of_squares)
        for chunk_slice in _batch_slices(
            0, len(examples), _BATCHES_PER_LAYOUT * _TRAINING_BATCH_SIZE
        ):
            for gradients in self._gradients_by_batch(
                examples[chunk_slice], layers, _TRAINING_BATCH_SIZE
            ):
                for layer, accumulator, (rows, gradient) in zip(
                    layers, accumulators, gradients, strict=True
                ):
                    accumulated = _add_to_rows(accumulator, rows, np.square(gradient))
                    gradient *= learning_rate
                    gradient /= np.sqrt(accumulated, out=accumulated)
                    _add_to_rows(layer, rows, gradient)
        return parameters

    def gradients(self, examples: np.ndarray, layers: list[np.ndarray]) -> Gradients:
        """Return each layer's sparse log-likelihood gradient as a (row indices, values) pair."""
        return next(self._gradients_by_batch(examples, layers, len(examples)))

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split ``parameters`` into views of the embeddings, hidden weights, and tree node weights and biases."""
        parts = np.split(
            parameters,
            np.cumsum([rows * columns for rows, columns in self._shapes])[:-1],
        )
        return list(map(np.reshape, parts, self._shapes))

    def _gradients_by_batch(
        self, examples: np.ndarray, layers: list[np.ndarray], size: int
    ) -> Iterator[Gradients]:
        """Yield the gradients for each mini-batch of ``size`` examples, using the weights in ``layers`` at that step.

        The mapping of gradients to rows doesn't depend on the weights, so it is precomputed for all batches.
        """
        embeddings, hidden_weights, node_weights, node_biases = layers
        batch_offsets = np.append(np.arange(0, len(examples), size), len(examples))
        targets = examples[:, -1]
        paths = _JaggedLayout(
            self._starts.take(targets), self._depths.take(targets), batch_offsets
        )
        nodes = _take(self._nodes, paths.places).astype(np.intp)
        example_ids = paths.owners
        half_signs = _take(self._turns, paths.places) * np.float32(0.5)
        contexts = examples[:, :-1].astype(np.intp, order="C")
        token_acc = _GradientAccumulator(
            contexts.ravel(), batch_offsets * contexts.shape[1]
        )
        node_acc = _GradientAccumulator(nodes, paths.bounds, example_ids)
        scratch = _ScratchBuffer(2 * np.diff(paths.bounds).max(), node_weights)
        for batch, (start, end) in enumerate(pairwise(paths.bounds.tolist())):
            batch_slice = slice(start, end)
            inputs, hidden = _compute_hidden_layer(
                layers, contexts[batch * size : (batch + 1) * size]
            )
            path_weights = scratch.gather(node_weights, nodes[batch_slice])
            logits = scratch.dot_rows(path_weights, hidden, example_ids[batch_slice])
            logits += _take(node_biases[:, 0], nodes[batch_slice])
            errors = half_signs[batch_slice] * (
                1 - np.tanh(half_signs[batch_slice] * logits)
            )
            hidden_grads = (
                paths.sums(scratch.scale_rows(path_weights, errors), batch)
                * (1 - np.abs(hidden)) ** 2
            )
            errors = node_acc.arrange(errors, batch)
            hidden_rows = node_acc.arrange(example_ids[batch_slice], batch)
            node_grads = node_acc.sums(
                scratch.scale_rows(scratch.gather(hidden, hidden_rows), errors), batch
            )
            embedding_grads = (hidden_grads @ hidden_weights.T).reshape(
                -1, embeddings.shape[1]
            )
            yield [
                (token_acc.rows_by_batch[batch], token_acc.of(embedding_grads, batch)),
                (np.arange(len(hidden_weights)), inputs.T @ hidden_grads),
                (node_acc.rows_by_batch[batch], node_grads),
                (node_acc.rows_by_batch[batch], node_acc.sums(errors[:, None], batch)),
            ]

    def _follow_paths(
        self, layers: list[np.ndarray], hidden: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's log-probability. Paths are batched by depth, and duplicates share one lookup."""
        *_, node_weights, node_biases = layers
        depths = self._depths.take(tokens)
        log_probs = np.empty(len(tokens))
        order = _stable_argsort(depths * self.edge + tokens)
        for depth, bounds in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths)))
        ):
            for batch_slice in _batch_slices(*bounds, _PATH_BATCH_SIZE):
                indices = order[batch_slice]
                starts, counts = _find_runs(tokens[indices])
                path_indices = self._starts[tokens[indices[starts]], None] + np.arange(
                    depth
                )
                nodes = self._nodes.take(path_indices)
                signs = self._turns.take(path_indices).repeat(counts, axis=0)
                path_weights = node_weights.take(nodes, axis=0).repeat(counts, axis=0)
                logits = np.einsum(
                    "ij,idj->id", hidden.take(indices, axis=0), path_weights
                )
                margins = signs * (
                    logits + node_biases.take(nodes).repeat(counts, axis=0)
                )
                # Multiply along the path first to take one logarithm per token instead of one per node.
                inverse_probs = 1 + np.exp(-margins.clip(min=_MIN_LOG_ODDS))
                log_probs[indices] = -np.log(
                    inverse_probs.T.astype(np.float64, order="C").prod(axis=0)
                )
        return log_probs


class _ScratchBuffer:
    """A preallocated buffer for up to ``rows`` rows of ``layer``, reused so that it stays in the CPU cache."""

    def __init__(self, rows: int, layer: np.ndarray):
        width = layer.shape[1]
        self._matrix, self._spare = (
            row.reshape(-1, width)
            for row in _allocate_aligned_rows(2, rows * width, layer.dtype)
        )
        self._factors = np.zeros((2, rows), layer.dtype).T
        self._ones = np.ones((2, width), layer.dtype)

    def gather(self, source: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Copy ``source[rows]`` into the buffer. The result is only valid until the next call."""
        return _take(source, rows, self._matrix[: len(rows)])

    def dot_rows(
        self, matrix: np.ndarray, source: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the row-wise dot product of ``matrix`` and ``source[rows]``."""
        return np.einsum(
            "ij,ij->i", _take(source, rows, self._spare[: len(rows)]), matrix
        )

    def scale_rows(self, matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Compute ``matrix *= factors[:, None]`` without broadcasting, which multiplies one short row at a time.

        Expanding the factors with a matrix product is much faster, provided they have a second column of zeros.
        """
        self._factors[: len(factors), 0] = factors
        matrix *= np.matmul(
            self._factors[: len(factors)], self._ones, out=self._spare[: len(factors)]
        )
        return matrix


class _JaggedLayout:
    """A jagged diagonal layout of runs, longest first: level 0 holds their first elements, level 1 their second, etc.

    ``places`` holds the element indices in that order and ``owners`` their run indices. One vectorised addition covers
    a whole level, whereas ``np.add.reduceat`` restarts for each column of each run. ``batch_offsets`` splits the runs
    into batches that are indexed, laid out and summed independently. ``bounds`` holds their offsets into ``places``.
    """

    def __init__(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        batch_offsets: np.ndarray | None = None,
    ):
        batch_offsets = (
            np.array([0, len(starts)]) if batch_offsets is None else batch_offsets
        )
        run_counts = np.diff(batch_offsets)
        depth = int(lengths.max(initial=2))
        levels = np.arange(len(run_counts) * depth)
        keys = (levels[::depth] + depth).repeat(run_counts) - lengths
        order = keys.astype(np.min_scalar_type(len(levels))).argsort(kind="stable")
        offsets = batch_offsets[:-1].repeat(run_counts)
        sizes = (
            np.bincount(keys, minlength=len(levels))
            .reshape(-1, depth)
            .cumsum(axis=1)[:, ::-1]
        )
        self._longest_first = order - offsets
        self._present = concat_ranges(batch_offsets[:-1].repeat(depth), sizes.ravel())
        self.places = _take(_take(starts, order), self._present)
        self.bounds = lengths_to_offsets(sizes.sum(axis=1))
        self.places += (levels % depth).repeat(sizes.ravel())
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order)) - offsets
        self._sizes = sizes.tolist()
        self._ranks = _split_by_offsets(ranks, batch_offsets)

    @property
    def owners(self) -> np.ndarray:
        return _take(self._longest_first, self._present)

    def sums(self, values: np.ndarray, batch: int = 0) -> np.ndarray:
        """Return the sum of each run. ``values`` has one row per entry of the batch's ``places`` and is overwritten.

        After a run's first element, full blocks of ``_LANES`` are summed pairwise and the remainder sequentially.
        This matches the summation order of ``reduceat``, which matters because training amplifies rounding errors.
        """
        sizes = self._sizes[batch]
        first, *rest = [
            values[start:end] for start, end in pairwise(accumulate(sizes, initial=0))
        ]
        total = rest[0]
        full_block_counts = [*sizes[_LANES::_LANES], 0]
        if full_block_counts[0]:
            lanes = [level[: full_block_counts[0]] for level in rest[:_LANES]]
            for level_index in range(_LANES, len(rest) - len(rest) % _LANES):
                lane = lanes[level_index % _LANES][
                    : full_block_counts[level_index // _LANES]
                ]
                lane += rest[level_index][: len(lane)]
            for target, source in _LANE_MERGES:
                lanes[target] += lanes[source]
        for level_index, level in enumerate(rest[1:], 1):
            start = full_block_counts[level_index // _LANES]
            if start < len(level):
                partial_sums = total[start : len(level)]
                partial_sums += level[start:] if start else level
        first[: len(total)] += total
        return _take(first, self._ranks[batch])


class _GradientAccumulator:
    """Sums sparse gradients by layer row. The ``rows`` attribute lists the distinct row indices of each batch.

    ``batch_offsets`` splits the gradients into batches. A row's gradients are summed in order of ``example_ids``
    (zero-based within each batch) if given, or in input order otherwise. Most rows receive only a few gradients and
    ``np.add.reduceat`` is slow on short runs, so it is only used for the longer ones.
    """

    def __init__(
        self,
        rows: np.ndarray,
        batch_offsets: np.ndarray | None = None,
        example_ids: np.ndarray | None = None,
    ):
        batch_offsets = (
            np.array([0, len(rows)]) if batch_offsets is None else batch_offsets
        )
        order, sorted_rows = _sort_batches(rows, batch_offsets, example_ids)
        is_start = is_run_start(sorted_rows)
        is_start[batch_offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(rows))
        batch_run_offsets = starts.searchsorted(batch_offsets)
        long_ids = np.flatnonzero(lengths > _LANES)
        long_lengths, long_batch_offsets, lengths[long_ids] = (
            lengths[long_ids],
            long_ids.searchsorted(batch_run_offsets),
            1,
        )
        self._levels = _JaggedLayout(starts, lengths, batch_run_offsets)
        long_offsets = lengths_to_offsets(long_lengths)
        short_runs = _split_by_offsets(
            _take(order, self._levels.places), self._levels.bounds
        )
        long_runs = _split_by_offsets(
            _take(order, concat_ranges(starts[long_ids], long_lengths)),
            long_offsets[long_batch_offsets],
        )
        self._order = list(map(np.concatenate, zip(short_runs, long_runs, strict=True)))
        batch_ids = owners(long_batch_offsets)
        self._long = _split_by_offsets(
            long_ids - batch_run_offsets[batch_ids], long_batch_offsets
        )
        shifts = np.diff(self._levels.bounds) - long_offsets[long_batch_offsets[:-1]]
        self._long_starts = _split_by_offsets(
            long_offsets[:-1] + shifts[batch_ids], long_batch_offsets
        )
        self.rows = _take(sorted_rows, starts)
        self.rows_by_batch = _split_by_offsets(self.rows, batch_run_offsets)

    def arrange(self, values: np.ndarray, batch: int) -> np.ndarray:
        """Reorder a batch's per-gradient values into the layout that ``sums`` expects. Some values appear twice."""
        return _take(values, self._order[batch])

    def sums(self, arranged: np.ndarray, batch: int) -> np.ndarray:
        sums = self._levels.sums(arranged, batch)
        _set_rows(
            sums, self._long[batch], np.add.reduceat(arranged, self._long_starts[batch])
        )
        return sums

    def of(self, gradients: np.ndarray, batch: int = 0) -> np.ndarray:
        return self.sums(self.arrange(gradients, batch), batch)


def _sort_batches(
    rows: np.ndarray, batch_offsets: np.ndarray, example_ids: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort each batch by row and example. Return the batch-relative sort indices and the sorted rows."""
    positions = np.arange(np.diff(batch_offsets).max())
    bits = len(positions).bit_length()
    packed = np.left_shift(rows, bits, dtype=np.int64)
    if example_ids is not None:
        packed |= example_ids
    for batch_keys in _split_by_offsets(packed, batch_offsets):
        batch_keys <<= bits
        batch_keys |= positions[: len(batch_keys)]
        batch_keys.sort()
    return packed & (2**bits - 1), np.right_shift(packed, 2 * bits, out=packed)


def _compute_hidden_layer(
    layers: list[np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's concatenated context embeddings and the hidden layer's softsign activations."""
    inputs = layers[0].take(contexts, axis=0).reshape(len(contexts), -1)
    pre_activations = inputs @ layers[1]
    return inputs, pre_activations / (1 + np.abs(pre_activations))


def _batch_slices(start: int, end: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    ]


def _split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _take(
    values: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return ``values[rows]`` for in-bounds indices. Uses wrap mode because the default mode buffers ``out``."""
    return values.take(rows, 0, out, "wrap")


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of small integers. Sorting keys packed with their indices is several times faster."""
    bits = len(keys).bit_length()
    packed = np.left_shift(keys, bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 2**bits - 1
    return packed


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    (offsets,) = np.concatenate(
        ([True], sorted_values[1:] != sorted_values[:-1], [True])
    ).nonzero()
    return offsets[:-1], offsets[1:] - offsets[:-1]


def _allocate_aligned_rows(rows: int, length: int, dtype: np.dtype) -> np.ndarray:
    """Allocate uninitialised, cache-line-aligned vectors, so that a row of weights doesn't straddle two cache lines."""
    row_bytes = (length * dtype.itemsize // _CACHE_LINE_BYTES + 1) * _CACHE_LINE_BYTES
    buffer = np.empty(rows * row_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: rows * row_bytes]
        .view(dtype)
        .reshape(rows, -1)[:, :length]
    )


def _add_to_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> np.ndarray:
    """Compute ``matrix[rows] += updates`` for distinct rows. Also overwrite ``updates`` with the sums and return it."""
    updates += _take(matrix, rows)
    _set_rows(matrix, rows, updates)
    return updates


def _set_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as one contiguous block."""
    if matrix.shape[1] == 1:
        matrix[:, 0][rows] = values[:, 0]
    else:
        row_dtype = _void_dtype(matrix.shape[1] * matrix.itemsize)
        matrix.view(row_dtype)[:, 0][rows] = values.view(row_dtype)[:, 0]


@cache
def _void_dtype(size: int) -> np.dtype:
    return np.dtype((np.void, size))


def _build_huffman_paths(
    token_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return all token paths' nodes, branch signs (1 or -1) and offsets, plus each node's log-odds of branch 1."""
    heap = [
        (count, token, [token]) for token, count in enumerate(token_counts.tolist())
    ]
    heapq.heapify(heap)
    paths, log_odds = [[] for _ in heap], []
    while len(heap) > 1:
        (left_count, tiebreaker, left_tokens), (right_count, _, right_tokens) = (
            heapq.heappop(heap),
            heapq.heappop(heap),
        )
        for sign, tokens in ((1, left_tokens), (-1, right_tokens)):
            for token in tokens:
                paths[token].append((len(log_odds), sign))
        log_odds.append(np.log(left_count / right_count))
        heapq.heappush(
            heap, (left_count + right_count, tiebreaker, left_tokens + right_tokens)
        )
    nodes, signs = np.array([step for path in paths for step in path]).T
    offsets = lengths_to_offsets(np.array(list(map(len, paths))))
    return (
        nodes.astype(np.min_scalar_type(len(log_odds))),
        signs.astype(np.int8),
        offsets,
        np.array(log_odds),
    )
