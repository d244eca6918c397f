"""The forecasting network: one ReLU recurrent layer with a linear head (Elman, 1990).

Every sequence starts from a zero hidden state ``s`` and is processed in chronological order::

    s = max(0, x * wx + s @ wh + bh)
    output = s @ wo + bo

Spark tasks call these methods on their local sequences, one sequence per matrix row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Sequences per batch, chosen so that the hidden states fit in the CPU cache.
_SLICE_ROWS = 96

# Doubles per cache line. Matrix multiplication is fastest when rows start and end on cache line boundaries.
_CACHE_LINE_DOUBLES = 8

# Minimum number of sequences at which skipping inactive units outweighs the cost of finding them.
_SPARSE_MIN_ROWS = 40
# Multiplications per matmul in a sparse step. Up to this threshold, OpenBLAS doesn't copy the operands first.
_SMALL_MATMUL_THRESHOLD = 1_000_000

# From this batch size, gathering weights per time step also pays off. Not a power of two, to avoid cache conflicts.
_WIDE_GROUP_ROWS = 31 * _CACHE_LINE_DOUBLES


def _batch_slices(sequences: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _SLICE_ROWS)
        for start in range(0, len(sequences), _SLICE_ROWS)
    ]


def _round_up_to_cache_line(num_doubles: int) -> int:
    return -(-num_doubles // _CACHE_LINE_DOUBLES) * _CACHE_LINE_DOUBLES


def _allocate_aligned(
    *shape: int, fill: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate an array aligned to a cache line boundary."""
    size = math.prod(shape)
    buffer = np.empty(size + _CACHE_LINE_DOUBLES)
    array = buffer[-buffer.ctypes.data // buffer.itemsize % _CACHE_LINE_DOUBLES :][
        :size
    ].reshape(shape)
    if fill is not None:
        array[:] = fill
    return array


def _order_by_sign_pattern(sequences: np.ndarray) -> np.ndarray:
    """Return row indices sorted by sign pattern, so that adjacent rows tend to activate the same units."""
    max_abs = np.maximum(np.abs(sequences).max(axis=1), np.finfo(float).tiny)
    signs = np.packbits(sequences < 0, axis=1)
    return np.lexsort((sequences.min(axis=1) / max_abs, *signs.T[::-1]))


def _group_by_sign_pattern(sequences: np.ndarray, size: int) -> list[np.ndarray]:
    """Split row indices into balanced groups of at most ``size`` that tend to activate the same units."""
    return np.array_split(
        _order_by_sign_pattern(sequences), math.ceil(len(sequences) / size)
    )


def _run_forward(
    cell: np.ndarray, inputs: np.ndarray, space: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Run the forward pass and return the states, the outputs and each column's count of active time steps.

    States and outputs are recorded before each input and after the last. Each state has one row per sequence and is
    stored in the ``space`` buffer. Trailing all-zero columns are trimmed, since they don't affect any product.
    """
    batch_size, seq_len = inputs.shape
    product, zeros = _allocate_aligned(2, batch_size, len(cell), fill=0.0)
    product[:, 1] = ones = np.ones(batch_size)
    states = []
    outputs = np.empty((seq_len + 1, batch_size))
    activation_sums = np.empty((seq_len + 1, len(cell)))
    io_col, width = product[:, 0], _CACHE_LINE_DOUBLES
    for values, output, sums in zip([*inputs.T, 0.0], outputs, activation_sums):
        state = space[: batch_size * width].reshape(batch_size, width)
        space = space[batch_size * width :]
        io_col[:] = values
        state[:] = product[:, :width]
        states.append(state)
        np.matmul(state, cell[:width], out=product)
        output[:] = io_col
        np.dot(ones, np.maximum(product, zeros, out=product), out=sums)
        width = _round_up_to_cache_line(sums.nonzero()[0].item(-1) + 1)
    return states, outputs, np.count_nonzero(activation_sums, axis=0)


def _run_backward(
    cell: np.ndarray, states: list[np.ndarray], output_grads: np.ndarray
) -> np.ndarray:
    """Compute the cell gradient by backpropagation through time (Werbos, 1990)."""
    batch_size = len(states[0])
    backward = _allocate_aligned(*cell.shape, fill=cell.T)
    gradient = _allocate_aligned(*cell.shape, fill=0.0)
    backward[:, :2] = 0.0
    product, write_buf, read_buf = _allocate_aligned(cell.size), *_allocate_aligned(
        2, batch_size * len(cell)
    )
    deltas = np.empty((batch_size, 1))
    for state, output_grad in zip(states[::-1], output_grads[::-1]):
        n_in, n_out = state.shape[1], deltas.shape[1]
        deltas[:, 0] = output_grad
        gradient[:n_in, :n_out] += np.matmul(
            state.T, deltas, out=product[: n_in * n_out].reshape(n_in, n_out)
        )
        deltas = np.matmul(
            deltas,
            backward[:n_out, :n_in],
            out=write_buf[: state.size].reshape(state.shape),
        )
        deltas *= state > 0.0
        write_buf, read_buf = read_buf, write_buf
    return gradient


def _backpropagate(
    cell: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and cell gradient for a small batch, minimising NumPy calls per time step."""
    (n_rows, seq_len), size = inputs.shape, len(cell)
    forward = _allocate_aligned(size, size, fill=cell)
    backward = _allocate_aligned(size, size, fill=cell.T)
    backward[:, :2] = 0.0
    (states, deltas), zeros = _allocate_aligned(
        2, seq_len + 1, n_rows, size
    ), _allocate_aligned(n_rows, size, fill=0.0)
    states[0] = deltas[-1] = 0.0
    states[0, :, 1] = 1.0
    for values, io_col, state, next_state in zip(
        inputs.T, states[:, :, 0], states, states[1:]
    ):
        io_col[:] = values
        np.maximum(np.matmul(state, forward, out=next_state), zeros, out=next_state)
    states[-1, :, 0] = 0.0

    errors = (states.reshape(-1, size) @ cell[:, 0].copy()).reshape(seq_len + 1, n_rows)
    errors[0] = 0.0
    errors[1:] -= labels.T
    steps = zip(
        2.0 * errors[::-1],
        deltas[::-1, :, 0],
        deltas[::-1],
        deltas[-2::-1],
        (states > 0.0)[::-1],
    )
    for output_grad, io_col, delta, prev_delta, relu_mask in steps:
        io_col[:] = output_grad
        np.multiply(
            np.matmul(delta, backward, out=prev_delta), relu_mask, out=prev_delta
        )
    return np.vdot(errors, errors), states.reshape(-1, size).T @ deltas.reshape(
        -1, size
    )


def _run_awake_units(
    cell: np.ndarray, inputs: np.ndarray, space: np.ndarray
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Run a sparse forward pass, recording active units, states and outputs before each input and after the last.

    Each state has one row per active unit (nonzero in at least one sequence) and is stored in the ``space`` buffer.
    """
    batch_size, seq_len = inputs.shape
    product, zeros = _allocate_aligned(2, len(cell), batch_size, fill=0.0)
    steps = []
    outputs = np.empty((seq_len + 1, batch_size))
    space = space[: (seq_len + 1) * product.size].reshape(-1, batch_size)
    for values, output in zip([*inputs.T.copy(), 0.0], outputs):
        product[:2] = 1.0
        # An overflowed unit has a NaN maximum, so it counts as active and propagates to the loss.
        (units,) = np.maximum.reduce(product, axis=1, initial=0.0).nonzero()
        state = space[: len(units)]
        space = space[len(units) :]
        np.maximum(
            product.take(units, axis=0, out=state, mode="clip"),
            zeros[: len(units)],
            out=state,
        )
        state[0] = values
        steps.append((units, state))
        output[:] = np.matmul(cell.take(units, axis=0).T, state, out=product)[0]
    return steps, outputs


def _backpropagate_sparse(
    cell: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and cell gradient for a large batch, using only the weights between active units."""
    space = _allocate_aligned((inputs.shape[1] + 1) * len(cell) * _WIDE_GROUP_ROWS)
    loss = 0.0
    gradient = np.zeros(cell.size)
    weight_buf = _allocate_aligned(cell.size)
    for rows in np.split(
        _order_by_sign_pattern(inputs),
        range(_WIDE_GROUP_ROWS, len(inputs), _WIDE_GROUP_ROWS),
    ):
        steps, errors = _run_awake_units(cell, inputs[rows], space)
        errors[0] = 0.0
        errors[1:] -= labels[rows].T
        loss += np.vdot(errors, errors)
        next_units, (write_buf, read_buf) = [0], _allocate_aligned(
            2, len(cell), len(rows), fill=0.0
        )
        for (units, state), output_grad in zip(steps[::-1], 2.0 * errors[::-1]):
            deltas = read_buf[: len(next_units)]
            weight_indices = (units[:, None] * len(cell) + next_units).ravel()
            flat = weight_buf[: len(weight_indices)]
            matrix = flat.reshape(len(units), len(next_units))
            deltas[0] = output_grad
            np.matmul(state, deltas.T, out=matrix)
            np.add.at(gradient, weight_indices, flat)
            cell.take(weight_indices, out=flat, mode="clip")
            # No gradient flows back through the input or the bias constant.
            prev_deltas = np.matmul(matrix[2:], deltas, out=write_buf[2 : len(units)])
            prev_deltas *= state[2:] > 0.0
            next_units, write_buf, read_buf = units, read_buf, write_buf
    return loss, gradient.reshape(cell.shape)


@dataclass(frozen=True, eq=False)
class Network:
    """The weights of a network; ``wh[i, j]`` is the weight from unit ``i`` to unit ``j``."""

    wx: np.ndarray
    wh: np.ndarray
    bh: np.ndarray
    wo: np.ndarray
    bo: float

    @classmethod
    def random(cls, hidden: int, seed: int) -> Network:
        """Create an untrained network with Glorot-uniform weights and zero biases."""
        rng = np.random.default_rng(seed)

        def glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
            limit = np.sqrt(6.0 / (fan_in + fan_out))
            return rng.uniform(-limit, limit, (fan_in, fan_out))

        cell = glorot_uniform(1 + hidden, hidden)
        return cls(
            cell[0], cell[1:], np.zeros(hidden), glorot_uniform(hidden, 1).ravel(), 0.0
        )

    @classmethod
    def from_vector(cls, hidden: int, vector: np.ndarray) -> Network:
        """Build a network from the flattened weights returned by :meth:`vector`."""
        wx, wh, bh, wo, bo = np.split(
            vector, np.cumsum([hidden, hidden * hidden, hidden, hidden])
        )
        return cls(wx, wh.reshape(hidden, hidden), bh, wo, bo.item())

    @property
    def hidden(self) -> int:
        """The number of recurrent units."""
        return len(self.wx)

    def vector(self) -> np.ndarray:
        """Flatten all weights into one vector: ``wx``, ``wh`` (row-major), ``bh``, ``wo`` and ``bo``."""
        return np.concatenate([self.wx, self.wh.ravel(), self.bh, self.wo, [self.bo]])

    def states(self, sequences: np.ndarray) -> np.ndarray:
        """Return the hidden state after each input, indexed by time step, sequence and unit."""
        batch_size, seq_len = sequences.shape
        inputs = np.column_stack([sequences.T.ravel(), np.ones(batch_size * seq_len)])
        states = (inputs @ np.vstack([self.wx, self.bh])).reshape(
            seq_len, batch_size, self.hidden
        )
        # np.maximum is three times as fast with an array of zeros as with a scalar.
        prev_state = zeros = np.zeros((batch_size, self.hidden))
        for state in states:
            state += prev_state @ self.wh
            prev_state = np.maximum(state, zeros, out=state)
        return states

    def outputs(self, sequences: np.ndarray) -> np.ndarray:
        """Return the output at every time step of each sequence."""
        result = np.empty(sequences.shape)
        for rows in _batch_slices(sequences):
            result[rows] = (self.states(sequences[rows]) @ self.wo).T + self.bo
        return result

    def forecast(self, windows: np.ndarray) -> np.ndarray:
        """Return the final output for each window without storing intermediate states."""
        hidden = self.hidden
        # Stacking the input and a constant 1 under the state reduces each step to a single matmul.
        cell = np.column_stack([self.wh.T, self.wx, self.bh])
        result = np.empty(len(windows))
        for rows in _batch_slices(windows):
            inputs = windows[rows].T
            stacked = np.zeros((hidden + 2, inputs.shape[1]))
            stacked[-1] = 1.0
            state = stacked[:hidden]
            product = np.empty_like(state)
            zeros = np.zeros_like(state)
            for values in inputs:
                stacked[hidden] = values
                np.maximum(np.matmul(cell, stacked, out=product), zeros, out=state)
            result[rows] = self.wo @ state + self.bo
        return result

    def loss(self, inputs: np.ndarray, labels: np.ndarray) -> float:
        """Return the sum of squared errors."""
        return float(np.square(self.outputs(inputs) - labels).sum())

    def loss_and_gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors, followed by its gradient in :meth:`vector` order.

        Both are sums over the sequences, so partial results from different tasks can be added together.
        """
        units = slice(2, self.hidden + 2)
        if len(inputs) < _SPARSE_MIN_ROWS:
            loss, grads = _backpropagate(self._cell(), inputs, labels)
        elif len(inputs) < _WIDE_GROUP_ROWS:
            loss, grads = self._backpropagate_sparsely(inputs, labels)
        else:
            # Sequences are the contiguous axis here, so the cell's padding would only add work.
            loss, grads = _backpropagate_sparse(
                self._cell()[: units.stop, : units.stop].copy(), inputs, labels
            )
        gradient = Network(
            grads[0, units],
            grads[units, units],
            grads[1, units],
            grads[units, 0],
            grads[1, 0],
        )
        return np.concatenate([[loss], gradient.vector()])

    def _backpropagate_sparsely(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the loss and cell gradient for a medium-sized batch, in groups that reuse one buffer."""
        cell = self._cell()
        units = slice(2, self.hidden + 2)
        groups = _group_by_sign_pattern(
            inputs, max(_SMALL_MATMUL_THRESHOLD // cell.size, _SPARSE_MIN_ROWS)
        )
        space = _allocate_aligned((inputs.shape[1] + 1) * len(groups[0]) * len(cell))
        order = np.arange(len(cell))
        active_counts = np.zeros(len(cell))
        active_counts[units] = np.count_nonzero(
            self.states(inputs[groups[0][[0, -1]]]), axis=(0, 1)
        )
        loss, gradient = 0.0, np.zeros_like(cell)
        for rows in groups:
            # Sort recently inactive units last, where they are likely to be trimmed.
            order[units] = 2 + np.argsort(-active_counts[units], kind="stable")
            permuted_cell = _allocate_aligned(*cell.shape, fill=cell[order][:, order])
            inverse_order = np.argsort(order)
            states, outputs, active_counts[order] = _run_forward(
                permuted_cell, inputs[rows], space
            )
            errors = np.vstack([np.zeros(len(rows)), outputs[1:] - labels[rows].T])
            loss += np.vdot(errors, errors)
            gradient += _run_backward(permuted_cell, states, 2.0 * errors)[
                inverse_order
            ][:, inverse_order]
        return loss, gradient

    def _cell(self) -> np.ndarray:
        """Pack all weights into one square matrix, zero-padded to a multiple of the cache line size.

        The matrix maps a row ``[input, 1, state]`` to ``[output, 1, next_state]``, where ``output`` is computed
        from ``state`` and ``next_state`` is the pre-activation (before ReLU).
        """
        size = _round_up_to_cache_line(self.hidden + 2)
        units = slice(2, self.hidden + 2)
        cell = np.zeros((size, size))
        cell[0, units], cell[1, units], cell[units, units] = self.wx, self.bh, self.wh
        cell[units, 0], cell[1, :2] = self.wo, (self.bo, 1.0)
        return cell
