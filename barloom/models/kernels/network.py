"""Two-layer LSTM: inference, backpropagation and training with Adam.

All weights are stored in one flat vector, in the order of :func:`tensor_shapes`. The columns
of a layer form four blocks: input gate, forget gate, cell candidate and output gate.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from numpy.lib.introspect import opt_func_info

from barloom.models.settings import NetworkSettings

# sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call activates all three gates and the candidate.
_SLOPES = (0.5, 0.5, 1.0, 0.5)

# Standard Adam decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

_PREDICTION_BATCH = 48

# Larger batches are cheaper per sample, but would be mostly padding for a short series.
SMALL_SCORING_BATCH, LARGE_SCORING_BATCH = 48, 128

# Lookup table of tanh at every multiple of 1 / _GRID, up to where it saturates in double precision.
_GRID, _GRID_END = 512, 20
_TANH_ON_GRID = np.tanh(np.arange(-_GRID_END * _GRID, _GRID_END * _GRID + 1) / _GRID)

# Doubles of this magnitude are 1 / _GRID apart. Adding it rounds to the grid, and the sum's low bits give the index.
_ROUNDING_OFFSET = 1.5 * 2**52 / _GRID
_GRID_START_BITS = np.float64(_ROUNDING_OFFSET - _GRID_END).view(np.int64)

# NumPy SIMD targets on which np.tanh is faster than the lookup table for float64.
_WIDE_SIMD_FEATURES = ("AVX512", "X86_V4")

Tanh = Callable[[np.ndarray], np.ndarray]


def tensor_shapes(n_features: int, units: int) -> dict[str, tuple[int, int]]:
    """Return the shape of each weight tensor, keyed by name."""
    return {
        "lstm1_kernel": (n_features, 4 * units),
        "lstm1_recurrent": (units, 4 * units),
        "lstm1_bias": (1, 4 * units),
        "lstm2_kernel": (units, 4 * units),
        "lstm2_recurrent": (units, 4 * units),
        "lstm2_bias": (1, 4 * units),
        "dense_kernel": (units, 1),
        "dense_bias": (1, 1),
    }


def initialize_weights(n_features: int, settings: NetworkSettings) -> np.ndarray:
    """Initialize Glorot-uniform kernels, orthogonal recurrent matrices and forget gate biases of 1."""
    rng = np.random.default_rng(settings.seed)
    tensors = []
    for name, shape in tensor_shapes(n_features, settings.units).items():
        if name.endswith("kernel"):
            tensors.append(rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)))
        elif name.endswith("recurrent"):
            tensors.append(np.linalg.qr(rng.standard_normal(shape).T)[0].T)
        else:
            tensors.append(np.arange(shape[1]) // settings.units == 1)
    return np.concatenate([tensor.ravel() for tensor in tensors]).astype(np.float32)


def _get_layer_views(
    weights: np.ndarray, n_features: int, units: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a view of each layer's weights, with its kernel, recurrent matrix and bias stacked into one matrix."""
    lstm1_end = (n_features + units + 1) * 4 * units
    dense_start = -(units + 1)
    lstm1 = weights[:lstm1_end]
    lstm2 = weights[lstm1_end:dense_start]
    return (
        lstm1.reshape(-1, 4 * units),
        lstm2.reshape(-1, 4 * units),
        weights[dense_start:],
    )


class _Workspace:
    """Constants and scratch buffers shared between layers to keep the training working set in the CPU cache."""

    def __init__(
        self, matrices: Sequence[np.ndarray], steps: int, batch_size: int
    ) -> None:
        self.zeros = partial(np.zeros, dtype=matrices[0].dtype)
        units = matrices[0].shape[1] // 4
        self.steps, self.batch = steps, batch_size
        self.slope = np.repeat(
            np.array(_SLOPES, matrices[0].dtype), units * batch_size
        ).reshape(-1, batch_size)
        self.shift, self.steepest = 1 - self.slope, self.slope**2
        self.d_gates = self.zeros((4 * units, batch_size))
        self.d_blocks = tuple(self.d_gates.reshape(4, units, batch_size))
        self.spare, self.d_output, self.d_cell = self.zeros((3, units, batch_size))
        # Store all time steps together so that a single matmul gives the gradient of a weight matrix.
        self.all_stacked = self.zeros((max(map(len, matrices)), steps, batch_size))
        self.all_d_gates = self.zeros((4 * units, steps, batch_size))


class _Layer:
    """An LSTM layer with reusable (step, unit, sample) buffers for a fixed batch size."""

    def __init__(self, matrix: np.ndarray, work: _Workspace) -> None:
        steps = work.steps
        batch_size = work.batch
        units = matrix.shape[1] // 4
        self.matrix, self.work = matrix, work
        # Stack the input, the previous output and a constant 1 for the bias so that each step needs one matmul.
        self.stacked = work.zeros((steps + 1, len(matrix), batch_size))
        self.d_stacked = work.zeros((len(matrix), batch_size))
        self.stacked[:, -1] = 1
        self.inputs, self.outputs = (
            self.stacked[:-1, : -units - 1],
            self.stacked[1:, -units - 1 : -1],
        )
        self.d_inputs = work.zeros(self.inputs.shape)
        blocks, (cells, cell_tanh) = work.zeros(
            (steps, 4, units, batch_size)
        ), work.zeros((2, steps + 1, units, batch_size))
        # Creating a view costs about as much as computing with it, so cache the views for each step.
        gates = blocks.reshape(steps, -1, batch_size)
        self.by_step = list(
            zip(
                self.stacked,
                gates,
                map(tuple, blocks),
                cells,
                cells[1:],
                cell_tanh,
                self.outputs,
            )
        )

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Return the output at every step, starting from a zero state. The next call overwrites the result."""
        self.inputs[:] = inputs
        transposed = self.matrix.T
        slope = self.work.slope
        shift = self.work.shift
        scratch = self.work.spare
        for (
            stacked,
            gates,
            (in_gate, forget_gate, candidate, out_gate),
            prev_cell,
            cell,
            cell_tanh,
            output,
        ) in self.by_step:
            np.matmul(transposed, stacked, out=gates)
            gates *= slope
            np.tanh(gates, out=gates)
            gates *= slope
            gates += shift
            np.multiply(forget_gate, prev_cell, out=cell)
            cell += np.multiply(in_gate, candidate, out=scratch)
            np.multiply(out_gate, np.tanh(cell, out=cell_tanh), out=output)
        return self.outputs

    def backward(
        self,
        d_outputs: Sequence[np.ndarray | float],
        d_matrix: np.ndarray,
        to_inputs: bool,
    ) -> None:
        """Backpropagate the last batch through time, filling ``d_matrix`` and, if ``to_inputs``, ``d_inputs``."""
        work, n_inputs = self.work, self.inputs.shape[1]
        d_gates = work.d_gates
        d_output = work.d_output
        d_cell = work.d_cell
        scratch = work.spare
        d_in_gate, d_forget_gate, d_candidate, d_out_gate = work.d_blocks
        d_input = self.d_stacked[:n_inputs]
        d_from_next_step = self.d_stacked[n_inputs:-1]
        d_cell[:] = d_from_next_step[:] = 0
        for step in reversed(range(work.steps)):
            (
                _,
                gates,
                (in_gate, forget_gate, candidate, out_gate),
                prev_cell,
                _,
                cell_tanh,
                output,
            ) = self.by_step[step]
            np.add(d_outputs[step], d_from_next_step, out=d_output)
            np.subtract(
                out_gate, np.multiply(output, cell_tanh, out=scratch), out=scratch
            )
            d_cell += np.multiply(d_output, scratch, out=scratch)
            np.subtract(gates, work.shift, out=d_gates)
            np.subtract(work.steepest, np.square(d_gates, out=d_gates), out=d_gates)
            for d_gate, factor in (
                (d_in_gate, candidate),
                (d_forget_gate, prev_cell),
                (d_candidate, in_gate),
            ):
                d_gate *= factor
                d_gate *= d_cell
            d_out_gate *= cell_tanh
            d_out_gate *= d_output
            d_cell *= forget_gate
            work.all_d_gates[:, step] = d_gates
            # No gradient is needed for the constant bias input or the initial zero state.
            grad_rows = slice(0 if to_inputs else n_inputs, -1 if step else n_inputs)
            np.matmul(self.matrix[grad_rows], d_gates, out=self.d_stacked[grad_rows])
            if to_inputs:
                self.d_inputs[step] = d_input
        all_stacked = work.all_stacked[: len(self.matrix)]
        all_stacked[:] = self.stacked[:-1].swapaxes(0, 1)
        flat_inputs, flat_d_gates = (
            array.reshape(len(array), -1) for array in (all_stacked, work.all_d_gates)
        )
        np.matmul(flat_inputs, flat_d_gates.T, out=d_matrix)


class Network:
    """An LSTM network backed by views of a flat weight vector, computing in that vector's dtype.

    Samples have shape (sample, step, feature).
    """

    def __init__(self, weights: np.ndarray, units: int) -> None:
        self.weights, self.units = weights, units
        self._layers_by_shape: dict[tuple, tuple[_Layer, _Layer, np.ndarray]] = {}

    def _layers_for(self, samples: np.ndarray) -> tuple[_Layer, _Layer, np.ndarray]:
        if samples.shape not in self._layers_by_shape:
            batch_size, steps, n_features = samples.shape
            lstm1, lstm2, dense = _get_layer_views(self.weights, n_features, self.units)
            work = _Workspace((lstm1, lstm2), steps, batch_size)
            self._layers_by_shape[samples.shape] = (
                _Layer(lstm1, work),
                _Layer(lstm2, work),
                dense,
            )
        return self._layers_by_shape[samples.shape]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return predictions with dropout disabled."""
        outputs = np.empty(len(samples))
        for start in range(0, len(samples), _PREDICTION_BATCH):
            batch = slice(start, start + _PREDICTION_BATCH)
            lstm1, lstm2, dense = self._layers_for(samples[batch])
            hidden = lstm2.forward(lstm1.forward(samples[batch].transpose(1, 2, 0)))
            outputs[batch] = dense[:-1] @ hidden[-1] + dense[-1]
        return outputs

    def squared_error(self, samples: np.ndarray, labels: np.ndarray) -> float:
        return float(np.square(self.predict(samples) - labels).sum())

    def gradient(
        self,
        samples: np.ndarray,
        labels: np.ndarray,
        kept: np.ndarray,
        d_weights: np.ndarray,
    ) -> float:
        """Return a batch's sum of squared errors and write the MSE gradient to ``d_weights``.

        ``kept`` holds the scaled dropout masks of shape (unit, sample): one for each step of the first
        layer, then one for the final output of the second.
        """
        lstm1, lstm2, dense = self._layers_for(samples)
        d_lstm1, d_lstm2, d_dense = _get_layer_views(
            d_weights, samples.shape[2], self.units
        )
        last_hidden = (
            lstm2.forward(lstm1.forward(samples.transpose(1, 2, 0)) * kept[:-1])[-1]
            * kept[-1]
        )
        errors = dense[:-1] @ last_hidden + dense[-1] - labels

        d_errors = errors * (2 / len(labels))
        d_dense[:-1], d_dense[-1] = last_hidden @ d_errors, d_errors.sum()
        d_outputs = [0.0] * (samples.shape[1] - 1) + [
            dense[:-1, None] * d_errors * kept[-1]
        ]
        lstm2.backward(d_outputs, d_lstm2, to_inputs=True)
        lstm1.backward(lstm2.d_inputs * kept[:-1], d_lstm1, to_inputs=False)
        return float(errors @ errors)


def _tanh(values: np.ndarray) -> np.ndarray:
    """Compute float64 tanh within 1e-15 by table lookup and the addition formula. np.tanh is slow on many CPUs."""
    remainder = values.clip(-_GRID_END, _GRID_END)
    scratch = remainder + _ROUNDING_OFFSET
    grid_tanh = _TANH_ON_GRID.take(
        scratch.view(np.int64) - _GRID_START_BITS, mode="clip"
    )
    scratch -= _ROUNDING_OFFSET
    remainder -= scratch
    # The remainder is small enough for the Taylor approximation tanh(x) = x - x**3 / 3.
    np.square(remainder, out=scratch)
    scratch *= -1 / 3
    scratch += 1
    remainder *= scratch
    np.multiply(grid_tanh, remainder, out=scratch)
    scratch += 1
    remainder += grid_tanh
    return np.divide(remainder, scratch, out=remainder)


def select_fastest_tanh() -> Tanh:
    """Return the fastest float64 tanh for this CPU. The returned function may overwrite its argument."""
    target = opt_func_info("^tanh$").get("tanh", {}).get("dd", {}).get("current", "")
    return (
        (lambda values: np.tanh(values, out=values))
        if target.startswith(_WIDE_SIMD_FEATURES)
        else _tanh
    )


def _build_inference_layer(
    matrix: np.ndarray, steps: int, batch_size: int, tanh: Tanh
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a :meth:`_Layer.forward` variant that saves no backpropagation state, so a batch fits in the CPU cache."""
    units = matrix.shape[1] // 4
    scaled_matrix = (matrix * np.repeat(_SLOPES, units)).T
    stacked = np.zeros((steps + 1, len(matrix), batch_size))
    stacked[:, -1] = 1

    def forward(inputs: np.ndarray) -> np.ndarray:
        stacked[:-1, : -units - 1] = inputs
        outputs = stacked[1:, -units - 1 : -1]
        cell = np.zeros((units, batch_size))
        for step, output in enumerate(outputs):
            gates = tanh(scaled_matrix @ stacked[step]).reshape(4, units, -1)
            in_gate, forget_gate, candidate, out_gate = gates
            gates[:2] += 1
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=in_gate)
            cell *= 0.5
            out_gate += 1
            out_gate *= 0.5
            output[:] = cell
            np.multiply(out_gate, tanh(output), out=output)
        return outputs

    return forward


def score(
    weights: np.ndarray,
    units: int,
    samples: np.ndarray,
    batch_size: int = SMALL_SCORING_BATCH,
    tanh: Tanh = _tanh,
) -> np.ndarray:
    """Return float64 predictions. The last batch is zero-padded so that every sample is computed the same way."""
    n_samples, steps, n_features = samples.shape
    *matrices, dense = _get_layer_views(
        weights.astype(float, copy=False), n_features, units
    )
    lstm1, lstm2 = (
        _build_inference_layer(matrix, steps, batch_size, tanh) for matrix in matrices
    )
    padded = np.concatenate(
        [samples, np.zeros((-n_samples % batch_size, steps, n_features))]
    )
    batches = padded.reshape(-1, batch_size, steps, n_features).transpose(0, 2, 3, 1)
    return np.ravel(
        [dense[:-1] @ lstm2(lstm1(inputs))[-1] + dense[-1] for inputs in batches]
    )[:n_samples]


class Trainer:
    """Adam optimizer (Kingma and Ba 2015) that trains its own copy of the weights."""

    def __init__(
        self, weights: np.ndarray, settings: NetworkSettings, *stream_ids: int
    ) -> None:
        self.weights = weights.copy()
        self.settings = settings
        self.network = Network(self.weights, settings.units)
        self.sums = np.zeros((2, len(weights)), weights.dtype)
        self._slope, (self._slope_sum, self._square_sum) = (
            np.zeros_like(weights),
            self.sums,
        )
        self.steps = 0
        self.reseed(*stream_ids)

    def reseed(self, *stream_ids: int) -> None:
        self._random = np.random.default_rng([self.settings.seed, 1, *stream_ids])

    def run(self, samples: np.ndarray, labels: np.ndarray) -> float:
        """Train for one pass over the samples in shuffled mini-batches and return the sum of squared errors."""
        order = self._random.permutation(len(labels))
        total_error = 0.0
        for start in range(0, len(order), self.settings.batch_size):
            batch = order[start : start + self.settings.batch_size]
            dropout_mask = self._dropout_factors(
                samples.shape[1] + 1, self.settings.units, len(batch)
            )
            total_error += self.network.gradient(
                samples[batch], labels[batch], dropout_mask, self._slope
            )
            self._descend()
        return total_error

    def _dropout_factors(self, *shape: int) -> np.ndarray:
        """Return an inverted dropout mask: 0 if dropped, else 1 / (1 - rate). Uses 16 random bits per element."""
        size = math.prod(shape)
        rate = self.settings.dropout
        draws = self._random.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[
            :size
        ]
        return (draws.reshape(shape) >= int(rate * 2**16)) * np.float32(1 / (1 - rate))

    def _descend(self) -> None:
        """Apply one Adam update from decayed sums of gradients and their squares. Overwrites the gradient buffer."""
        self.steps += 1
        mean_scale = (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**self.steps)
        rms_scale = math.sqrt((1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**self.steps))
        self._slope_sum *= _MEAN_DECAY
        self._slope_sum += self._slope
        self._square_sum *= _SQUARE_DECAY
        self._square_sum += np.square(self._slope, out=self._slope)
        update = np.sqrt(self._square_sum, out=self._slope)
        update += _EPSILON / math.sqrt(1 - _SQUARE_DECAY)
        np.divide(self._slope_sum, update, out=update)
        update *= self.settings.learning_rate * mean_scale / rms_scale
        self.weights -= update


@dataclass
class EarlyStopping:
    """Track the loss curves and the weights from the earliest epoch with the lowest validation loss."""

    settings: NetworkSettings
    loss: list[float] = field(default_factory=list)
    val_loss: list[float] = field(default_factory=list)
    best_epoch: int = 0
    weights: np.ndarray | None = None

    def record(self, weights: np.ndarray, loss: float, val_loss: float) -> None:
        self.loss.append(loss)
        self.val_loss.append(val_loss)
        if not self.best_epoch or val_loss < self.val_loss[self.best_epoch - 1]:
            self.best_epoch, self.weights = len(self.loss), weights.copy()

    @property
    def finished(self) -> bool:
        return len(self.loss) >= min(
            self.settings.max_epochs, self.best_epoch + self.settings.patience
        )


class TrainingRun:
    """Train one network as a single sequence of Adam updates, receiving the samples in blocks.

    Samples must arrive in the same order every epoch, in blocks of a multiple of ``shuffled_batches``
    batches. Results are then independent of block boundaries. The caller computes the validation loss.
    """

    def __init__(self, n_features: int, settings: NetworkSettings) -> None:
        self.settings = settings
        self.trainer = Trainer(initialize_weights(n_features, settings), settings)
        self.fit = EarlyStopping(settings)
        # Sample count and sum of squared errors for the current epoch.
        self.seen, self.error = 0, 0.0

    def feed(self, steps: np.ndarray, labels: np.ndarray) -> None:
        shuffle_size = self.settings.batch_size * self.settings.shuffled_batches
        for start in range(0, len(labels), shuffle_size):
            self.trainer.reseed(len(self.fit.loss), self.seen + start)
            self.error += self.trainer.run(
                steps[start : start + shuffle_size],
                labels[start : start + shuffle_size],
            )
        self.seen += len(labels)

    def end_epoch(self, val_loss: float) -> None:
        self.fit.record(
            self.trainer.weights,
            self.error / self.seen if self.seen else math.nan,
            val_loss,
        )
        self.seen, self.error = 0, 0.0

    def state(self) -> bytes:
        """Serialize a checkpoint from which another task can resume training."""
        trainer = self.trainer
        fit = self.fit
        buffer = io.BytesIO()
        weights = (
            trainer.weights,
            trainer.weights if fit.weights is None else fit.weights,
            *trainer.sums,
        )
        counts = trainer.steps, fit.best_epoch, self.seen
        np.savez(
            buffer,
            weights=weights,
            counts=counts,
            error=self.error,
            curves=[fit.loss, fit.val_loss],
        )
        return buffer.getvalue()

    def resume(self, state: bytes) -> None:
        trainer = self.trainer
        fit = self.fit
        checkpoint = np.load(io.BytesIO(state))
        trainer.weights[:], fit.weights, *trainer.sums[:] = checkpoint["weights"]
        trainer.steps, fit.best_epoch, self.seen = checkpoint["counts"].tolist()
        self.error, (fit.loss, fit.val_loss) = (
            checkpoint["error"].item(),
            checkpoint["curves"].tolist(),
        )
