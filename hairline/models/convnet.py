"""Forward and backward pass of the three-block convolutional network, used inside Arrow tasks.

Each block is a 3x3 convolution, ReLU and 2x2 max pooling. The blocks are followed by a dense layer with ReLU,
dropout, batch normalisation and one sigmoid output. Weights are flat arrays keyed by registry column name.

The four convolutions in a pooling window all read the same 4x4 patch, so a block is a single
matrix product over those patches followed by a maximum. Each position in the window reads only
a 3x3 region of the patch, which lets the backward pass skip many multiplications.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import as_strided

Weights = dict[str, np.ndarray]

CONV_BLOCKS = ("conv1", "conv2", "conv3")
TRAINABLE_WEIGHT_NAMES = tuple(
    f"{layer}_{param}"
    for layer in (*CONV_BLOCKS, "fc1", "bn", "fc2")
    for param in ("weight", "bias")
)
WEIGHT_NAMES = (*TRAINABLE_WEIGHT_NAMES, "bn_mean", "bn_var")

DROPOUT = 0.5
BN_EPSILON = 1e-5

_POOL_OFFSETS = ((0, 0), (0, 1), (1, 0), (1, 1))
# For each row of a patch, the pooling positions that read it.
_KERNEL_ROW_SLICES = (slice(0, 2), slice(0, 4), slice(0, 4), slice(2, 4))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def init_weights(widths: Sequence[int], image_size: int, seed: int) -> Weights:
    """Randomly initialise weights for the given widths of the three blocks and the dense layer."""
    rng = np.random.default_rng(seed)
    conv1_width, conv2_width, conv3_width, hidden_size = widths
    fan_ins = (
        3 * 9,
        conv1_width * 9,
        conv2_width * 9,
        conv3_width * (image_size // 8) ** 2,
        hidden_size,
    )
    weights = {"bn_weight": np.ones(hidden_size), "bn_var": np.ones(hidden_size)}
    weights |= {"bn_bias": np.zeros(hidden_size), "bn_mean": np.zeros(hidden_size)}
    for layer, fan_in, num_outputs in zip(
        (*CONV_BLOCKS, "fc1", "fc2"), fan_ins, (*widths, 1)
    ):
        weights[f"{layer}_weight"] = rng.uniform(-1, 1, num_outputs * fan_in) / np.sqrt(
            fan_in
        )
        weights[f"{layer}_bias"] = rng.uniform(-1, 1, num_outputs) / np.sqrt(fan_in)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _patch_view(padded: np.ndarray) -> np.ndarray:
    """Return a strided view of zero-padded input as [channel][patch row][patch column][pooled row][pooled column]."""
    channels, height, width = padded.shape
    channel_stride, row_stride, column_stride = padded.strides
    shape = (channels, 4, 4, height // 2 - 1, width // 2 - 1)
    return as_strided(
        padded,
        shape,
        (channel_stride, row_stride, column_stride, 2 * row_stride, 2 * column_stride),
    )


def _padded_zeros(inputs: np.ndarray) -> np.ndarray:
    channels, height, width = inputs.shape
    return np.zeros((channels, height + 2, width + 2), inputs.dtype)


def _extract_patches(inputs: np.ndarray) -> np.ndarray:
    padded = _padded_zeros(inputs)
    padded[:, 1:-1, 1:-1] = inputs
    return _patch_view(padded).reshape(16 * len(inputs), -1)


class _ConvBlock:
    def __init__(self, weight: np.ndarray, bias: np.ndarray):
        filters = weight.reshape(len(bias), -1, 3, 3)
        shifted = np.zeros((4, *filters.shape[:2], 4, 4), weight.dtype)
        for position, (row, column) in enumerate(_POOL_OFFSETS):
            shifted[position, :, :, row : row + 3, column : column + 3] = filters
        self.matrix = shifted.reshape(4 * len(bias), -1)
        self.row_matrices = [
            shifted[positions, :, :, row].reshape(-1, 4 * filters.shape[1])
            for row, positions in enumerate(_KERNEL_ROW_SLICES)
        ]
        self.bias = bias[:, None]

    def forward(self, inputs: np.ndarray, tape: list | None) -> np.ndarray:
        conv_outputs = (self.matrix @ _extract_patches(inputs)).reshape(
            4, len(self.bias), -1
        )
        pooled = conv_outputs.max(axis=0)
        output = pooled + self.bias
        np.maximum(output, np.zeros_like(output), out=output)
        if tape is not None:
            tape.append((inputs, conv_outputs == pooled, output > 0))
        return output.reshape(len(self.bias), inputs.shape[1] // 2, -1)

    def corner_slopes(
        self, grad: np.ndarray, max_mask: np.ndarray, relu_mask: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through ReLU and max pooling, splitting the gradient evenly between tied maxima."""
        grad_per_max = (
            grad.reshape(relu_mask.shape)
            * relu_mask
            / max_mask.sum(axis=0, dtype=np.uint8)
        )
        return max_mask * grad_per_max

    def input_slope(self, conv_grads: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        padded_grad = _padded_zeros(inputs)
        patch_grads = _patch_view(padded_grad)
        for row, (matrix, positions) in enumerate(
            zip(self.row_matrices, _KERNEL_ROW_SLICES)
        ):
            row_grads = (
                matrix.T @ conv_grads[positions].reshape(len(matrix), -1)
            ).reshape(patch_grads[:, row].shape)
            for column in range(4):
                patch_grads[:, row, column] += row_grads[:, column]
        return padded_grad[:, 1:-1, 1:-1]

    def weight_slopes(
        self, conv_grads: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        patches = _extract_patches(inputs).reshape(len(inputs), 4, 4, -1)
        weight_grad = sum(
            grad
            @ patches[:, row : row + 3, column : column + 3]
            .reshape(9 * len(inputs), -1)
            .T
            for grad, (row, column) in zip(conv_grads, _POOL_OFFSETS)
        )
        return weight_grad.ravel(), conv_grads.sum(axis=2).sum(axis=0)


class Network:
    """The convolutional network for a given set of weights."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._blocks = [
            _ConvBlock(weights[f"{name}_weight"], weights[f"{name}_bias"])
            for name in CONV_BLOCKS
        ]
        self._dense = weights["fc1_weight"].reshape(len(weights["fc1_bias"]), -1)

    def _features(self, tensor: np.ndarray, tape: list | None = None) -> np.ndarray:
        for block in self._blocks:
            tensor = block.forward(tensor, tape)
        return tensor.ravel()

    def scores(self, tensors: Iterable[np.ndarray]) -> np.ndarray:
        """Return crack probabilities using the stored batch norm statistics and no dropout.

        The dense layer's weights are read once for the whole batch.
        """
        w = self._weights
        features = np.stack([self._features(tensor) for tensor in tensors])
        hidden = np.maximum(features @ self._dense.T + w["fc1_bias"], 0)
        scaled = (hidden - w["bn_mean"]) / np.sqrt(w["bn_var"] + BN_EPSILON) * w[
            "bn_weight"
        ] + w["bn_bias"]
        return sigmoid((scaled @ w["fc2_weight"] + w["fc2_bias"]).astype(np.float64))

    def gradients(
        self,
        tensors: Iterable[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[Weights, Weights]:
        """Return the gradients of a batch's mean log loss in training mode, and its batch norm statistics."""
        w, batch_size = self._weights, len(labels)
        tapes = [[] for _ in labels]
        features = np.stack(
            [self._features(tensor, tape) for tensor, tape in zip(tensors, tapes)]
        )
        hidden = features @ self._dense.T + w["fc1_bias"]
        mask = ((hidden > 0) & (rng.random(hidden.shape) >= DROPOUT)).astype(
            hidden.dtype
        ) / (1 - DROPOUT)
        hidden *= mask
        mean = hidden.mean(axis=0)
        variance = hidden.var(axis=0)
        std = np.sqrt(variance + BN_EPSILON)
        normalised = (hidden - mean) / std
        scaled = normalised * w["bn_weight"] + w["bn_bias"]

        d_logits = (
            (sigmoid(scaled @ w["fc2_weight"] + w["fc2_bias"]) - labels) / batch_size
        ).astype(hidden.dtype)
        d_scaled = np.outer(d_logits, w["fc2_weight"])
        d_centred = (
            d_scaled
            - d_scaled.mean(axis=0)
            - normalised * (d_scaled * normalised).mean(axis=0)
        )
        d_hidden = d_centred * w["bn_weight"] / std * mask
        grads = dict.fromkeys(TRAINABLE_WEIGHT_NAMES, 0) | {
            "fc2_weight": d_logits @ scaled,
            "fc2_bias": d_logits.sum(keepdims=True),
            "bn_weight": (d_scaled * normalised).sum(axis=0),
            "bn_bias": d_scaled.sum(axis=0),
            "fc1_weight": (d_hidden.T @ features).ravel(),
            "fc1_bias": d_hidden.sum(axis=0),
        }
        for grad, tape in zip(d_hidden @ self._dense, tapes):
            for name, block, (inputs, max_mask, relu_mask) in reversed(
                list(zip(CONV_BLOCKS, self._blocks, tape))
            ):
                conv_grads = block.corner_slopes(grad, max_mask, relu_mask)
                weight_grad, bias_grad = block.weight_slopes(conv_grads, inputs)
                grads[f"{name}_weight"] += weight_grad
                grads[f"{name}_bias"] += bias_grad
                if name != CONV_BLOCKS[0]:
                    grad = block.input_slope(conv_grads, inputs)
        return grads, {
            "bn_mean": mean,
            "bn_var": variance * batch_size / max(batch_size - 1, 1),
        }
