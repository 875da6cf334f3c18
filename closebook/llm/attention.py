"""A small causal self-attention network in NumPy, with backpropagation and an optimiser.

A single head attends to the current and earlier positions, using a recency bias instead of position
embeddings (Press et al., 2022). A clipped residual connection feeds a two-level hierarchical
softmax that predicts the next subword's class: first its group, then the member of that group
(Morin and Bengio, 2005). Computation is vectorised over a batch of windows. Logits are in bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from closebook.llm.ragged import lengths_to_offsets, offsets_to_parent_indices

_LN_2 = math.log(2)
_MAX_SCORE = 20.0


class Windows(NamedTuple):
    """Window start offsets (``starts``) and the loss mask of each window's tokens (``counts``)."""

    starts: np.ndarray
    counts: np.ndarray


def build_sliding_windows(
    offsets: np.ndarray, context_length: int, stride: int
) -> Windows:
    """Build windows of ``context_length`` tokens, ``stride`` apart, that score each token once.

    Every text starts a new window. Overlapping tokens are scored in the earlier window and serve
    only as context in the later one. Positions past the end of a text are masked out, and earlier
    positions cannot attend to them.
    """
    overlap = context_length - stride
    window_offsets = lengths_to_offsets(
        np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    )
    text_indices = offsets_to_parent_indices(window_offsets)
    window_indices = np.arange(window_offsets[-1]) - window_offsets[text_indices]
    starts = offsets[text_indices] + window_indices * stride
    prefix_masks = np.tri(context_length + 1, context_length, -1, dtype=bool)
    in_text = prefix_masks.take(offsets[text_indices + 1] - starts, axis=0, mode="clip")
    return Windows(
        starts, in_text & ~prefix_masks.take((window_indices > 0) * overlap, axis=0)
    )


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    divisors: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


class _SoftmaxOutputs(NamedTuple):
    """The scored positions, sorted by target group, with the outputs of both softmax levels."""

    places: np.ndarray
    groups: list[slice]
    hidden: np.ndarray
    probabilities: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class Network:
    """All weights packed in one matrix: embeddings, then the query, value and output projections.

    With a single head, the key projection is folded into the query's. Each softmax has ``branches``
    outputs, and class ``c`` is member ``c % branches`` of group ``c // branches``. ``members``
    holds the number of classes in each group; unused slots get zero probability.
    """

    weights: np.ndarray
    members: tuple[int, ...]

    @classmethod
    def initial(
        cls, vocab_size: int, group_sizes: tuple[int, ...], dim: int, seed: int = 0
    ) -> Network:
        """Initialise a network with small random weights."""
        shape = (vocab_size + 2 * dim + len(group_sizes) * (len(group_sizes) + 1), dim)
        weights = np.random.default_rng(seed).standard_normal(shape, np.float32)
        return cls(weights * np.float32(0.1), group_sizes)

    @property
    def branches(self) -> int:
        """The branching factor: the maximum number of outputs per softmax."""
        return len(self.members)

    @property
    def subwords(self) -> int:
        """The number of embeddings."""
        return (
            len(self.weights)
            - 2 * self.weights.shape[1]
            - self.branches * (self.branches + 1)
        )

    def log2_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the target class's log2 probability at each position selected by ``loss_mask``."""
        softmax = self._choose(self._forward(inputs).hidden, targets, loss_mask)
        log_probs = np.empty(loss_mask.shape, self.weights.dtype)
        log_probs.put(
            softmax.places,
            _row_sums(np.log2(softmax.probabilities.take(softmax.right))),
        )
        return log_probs[loss_mask]

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the weight rows a batch uses, and their loss gradients in bits."""
        (query, value), output_weights = self._projections(), self._outputs()
        embedded, keys, queries, attention, divisors, attended, hidden = self._forward(
            inputs
        )
        positions, groups, scored_hidden, d_logits, target_indices = self._choose(
            hidden, targets, loss_mask
        )

        d_logits.reshape(-1)[target_indices] -= 1
        d_output_weights = np.stack(
            [d_logits[group].T @ scored_hidden[group] for group in groups]
        )
        d_groups, d_members = np.split(d_output_weights, 2, axis=1)
        d_scored_hidden = _grouped_product(d_logits, output_weights, groups)
        d_residual = np.zeros_like(hidden)
        _put_rows(
            d_residual.reshape(-1, hidden.shape[2]),
            positions,
            d_scored_hidden * (abs(scored_hidden) < 1),
        )

        d_attended = _project(d_residual, value.T)
        d_attended /= divisors
        d_embedded = attention.mT @ d_attended
        d_scores = d_attended @ keys
        d_scores -= _repeated_row_sums(d_attended * attended, inputs.shape[1])
        d_scores *= attention
        d_queries = d_scores @ embedded
        d_embedded += d_scores.mT @ queries
        d_embedded += _project(d_queries, query.T)
        d_embedded += d_residual

        subword_ids, d_subwords = _sum_by_id(inputs, d_embedded, self.subwords)
        rows = np.concatenate(
            [subword_ids, np.arange(self.subwords, len(self.weights))]
        )
        d_query = _outer_sum(embedded, d_queries)
        d_value = _outer_sum(attended, d_residual)
        return rows, np.concatenate(
            [d_subwords, d_query, d_value, d_groups.sum(0), *d_members]
        )

    def _projections(self) -> tuple[np.ndarray, np.ndarray]:
        projections = self.weights[self.subwords :]
        dim = self.weights.shape[1]
        return projections[:dim], projections[dim : 2 * dim]

    def _outputs(self) -> np.ndarray:
        """Return each group's output weights: the shared group-level rows, then its member rows."""
        rows = self.weights[self.subwords + 2 * self.weights.shape[1] :]
        softmax_weights = rows.reshape(self.branches + 1, self.branches, -1)
        return np.concatenate(
            np.broadcast_arrays(softmax_weights[:1], softmax_weights[1:]), axis=1
        )

    def _choose(
        self, hidden: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> _SoftmaxOutputs:
        positions = np.flatnonzero(loss_mask)
        positions = positions.take(targets.take(positions).argsort(kind="stable"))
        group_ids, member_ids = np.divmod(targets.take(positions), self.branches)
        groups = [
            slice(*bounds)
            for bounds in pairwise(group_ids.searchsorted(range(self.branches + 1)))
        ]
        scored_hidden = hidden.reshape(-1, hidden.shape[2]).take(positions, axis=0)

        probs = _grouped_product(
            scored_hidden, _transposed(self._outputs()) * _LN_2, groups
        )
        np.exp(probs, out=probs)[:, np.count_nonzero(self.members) : self.branches] = 0
        for rows, group_size in zip(groups, self.members):
            probs[rows, self.branches + group_size :] = 0
        totals = _row_sums(probs.reshape(-1, self.branches))
        probs *= np.repeat(1 / totals, self.branches).reshape(probs.shape)
        target_indices = _flat_target_indices(
            np.stack([group_ids, member_ids], axis=1), self.branches
        )
        return _SoftmaxOutputs(positions, groups, scored_hidden, probs, target_indices)

    def _forward(self, inputs: np.ndarray) -> _Activations:
        query, value = self._projections()
        embedded = self.weights.take(inputs, axis=0)
        keys = _transposed(embedded)
        queries = _project(embedded, query)
        attention = queries @ keys
        np.exp(attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention), out=attention)
        attention *= _causal_mask(inputs.shape[1])
        divisors = _repeated_row_sums(attention, embedded.shape[2])
        attended = attention @ embedded
        attended /= divisors
        hidden = _project(attended, value)
        hidden += embedded
        hidden.clip(-1, 1, out=hidden)
        return _Activations(
            embedded, keys, queries, attention, divisors, attended, hidden
        )


class Trainer:
    """Trains a copy of a network with row-wise Adagrad: one step size per row of weights."""

    def __init__(self, network: Network, rate: float):
        self.network = Network(network.weights.copy(), network.members)
        self._rate = rate
        self._squares = np.ones(len(network.weights), np.float32)

    def step(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        """Run one optimiser step on a batch of windows."""
        rows, gradient = self.network.gradients(inputs, targets, loss_mask)
        sum_squares = (
            self._squares.take(rows)
            + _row_sums(gradient * gradient) / gradient.shape[1]
        )
        gradient *= (self._rate / np.sqrt(sum_squares))[:, None]
        self._squares.put(rows, sum_squares)
        _put_rows(
            self.network.weights,
            rows,
            self.network.weights.take(rows, axis=0) - gradient,
        )


def _causal_mask(context_length: int) -> np.ndarray:
    """Build a multiplicative attention mask: 0 for future positions, decaying for earlier ones."""
    distances = np.subtract.outer(*[np.arange(context_length, dtype=np.float32)] * 2)
    return (distances >= 0) / (1 + abs(distances))


def _transposed(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _flat_target_indices(targets: np.ndarray, num_classes: int) -> np.ndarray:
    return (
        np.arange(0, targets.size * num_classes, num_classes).reshape(targets.shape)
        + targets
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, much faster than ``sum`` for a short axis."""
    *shape, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(shape)


def _repeated_row_sums(windows: np.ndarray, width: int) -> np.ndarray:
    """Sum over the last axis and repeat ``width`` times, avoiding slow short-axis broadcasting."""
    return _project(windows, np.ones((windows.shape[2], width), windows.dtype))


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as a single element."""
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _to_cache_blocks(windows: np.ndarray) -> np.ndarray:
    """Reshape windows into blocks that amortise call overhead but still fit in the CPU cache."""
    return windows.reshape(
        len(windows) // math.gcd(len(windows), 16), -1, windows.shape[2]
    )


def _project(windows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_to_cache_blocks(windows) @ np.ascontiguousarray(matrix)).reshape(
        *windows.shape[:2], -1
    )


def _grouped_product(
    rows: np.ndarray, matrices: np.ndarray, groups: list[slice]
) -> np.ndarray:
    """Multiply each group of rows by its corresponding matrix."""
    product = np.empty((len(rows), matrices.shape[2]), rows.dtype)
    for group, matrix in zip(groups, matrices):
        np.matmul(rows[group], matrix, out=product[group])
    return product


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products over all positions."""
    return (_to_cache_blocks(left).mT @ _to_cache_blocks(right)).sum(axis=0)


def _sum_by_id(
    ids: np.ndarray, vectors: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids and the sum of the vectors for each. Ids must be below ``size``."""
    ids = ids.ravel().astype(np.intp)
    is_present = np.zeros(size, bool)
    indices = np.empty(size, np.intp)
    is_present[ids] = True
    unique_ids = np.flatnonzero(is_present)
    indices[unique_ids] = np.arange(len(unique_ids))
    indices = indices.take(ids)
    totals = np.zeros((len(unique_ids), vectors.shape[2]), vectors.dtype)
    for total, column in zip(totals.T, vectors.reshape(len(ids), -1).T):
        np.add.at(total, indices, column)
    return unique_ids, totals
