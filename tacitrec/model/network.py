"""Dense layers, and the forward and backward passes that a task runs on a block of embeddings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tacitrec.functions.arrow import iter_slices

USER, ITEM = "user", "item"
SIDES = (USER, ITEM)

# Process user-item pairs in chunks whose widest layer holds about this many values, so they fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 17
_MIN_EXAMPLES_PER_CHUNK = 2000


@dataclass(frozen=True)
class ModelShape:
    """The dimensions of a model.

    Attributes:
        factors: the number of user and item embedding dimensions that are multiplied element-wise.
        layers: the MLP input width (half from each embedding), followed by the width of each hidden layer.
    """

    factors: int = 8
    layers: tuple[int, ...] = (16, 8, 4, 2)

    def __post_init__(self) -> None:
        if len(self.layers) < 2 or min(self.factors, *self.layers) < 1:
            raise ValueError(
                "a model needs positive sizes for its factors, its input and at least one hidden layer"
            )
        if self.layers[0] % 2:
            raise ValueError(
                f"the first layer size must be even, as two vectors share it; got {self.layers[0]}"
            )

    @property
    def width(self) -> int:
        """The dimension of a user or item embedding."""
        return self.factors + self.layers[0] // 2

    @property
    def kernel_shapes(self) -> list[tuple[int, int]]:
        """The input and output sizes of each hidden layer and of the output layer."""
        return [*pairwise(self.layers), (self.factors + self.layers[-1], 1)]


class ProjectedEmbeddings(NamedTuple):
    """Precomputed user or item terms that are reused across pairs, with one column per embedding."""

    factors: np.ndarray
    hidden: np.ndarray

    def part(self, columns: slice) -> ProjectedEmbeddings:
        """Return a view of the given slice of columns."""
        return ProjectedEmbeddings(self.factors[:, columns], self.hidden[:, columns])

    def take(self, indices: np.ndarray) -> ProjectedEmbeddings:
        """Return a copy of the columns at the given indices."""
        return ProjectedEmbeddings(
            self.factors.take(indices, axis=1), self.hidden.take(indices, axis=1)
        )


@dataclass(frozen=True, eq=False)
class Network:
    """The hidden layers and the output layer. Their size depends only on the model shape, not on the data."""

    kernels: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]

    def __post_init__(self) -> None:
        if len(self.kernels) < 2 or any(kernel.ndim != 2 for kernel in self.kernels):
            raise ValueError(
                "a model needs a rectangular kernel for at least one hidden layer and the output"
            )
        expected = [(dims, dims[1:]) for dims in self.shape.kernel_shapes]
        actual = [
            (kernel.shape, bias.shape)
            for kernel, bias in zip(self.kernels, self.biases, strict=True)
        ]
        if actual != expected:
            raise ValueError(
                f"the kernels and biases {actual} do not fit together; expected {expected}"
            )
        if not all(
            np.isfinite(tensor).all() for tensor in (*self.kernels, *self.biases)
        ):
            raise ValueError("the layers hold a weight that is not finite")

    @classmethod
    def from_tensors(cls, tensors: Mapping[str, np.ndarray]) -> Network:
        """Build a network from the output of :meth:`tensors`, ignoring any other tensors."""
        layers = range(1, 1 + sum(name.startswith("kernel_") for name in tensors))
        return cls(
            tuple(tensors[f"kernel_{layer}"] for layer in layers),
            tuple(tensors[f"bias_{layer}"][0] for layer in layers),
        )

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the tensors by name (``kernel_1``, ``bias_1``, etc.), with each bias as a single-row matrix."""
        kernels = {
            f"kernel_{layer}": kernel for layer, kernel in enumerate(self.kernels, 1)
        }
        return kernels | {
            f"bias_{layer}": bias[None, :] for layer, bias in enumerate(self.biases, 1)
        }

    def astype(self, dtype: str) -> Network:
        """Return a copy of the network cast to the given floating-point dtype."""
        return Network.from_tensors(
            {name: tensor.astype(dtype) for name, tensor in self.tensors().items()}
        )

    @property
    def shape(self) -> ModelShape:
        """The model dimensions, inferred from the kernels."""
        layers = (
            len(self.kernels[0]),
            *(kernel.shape[1] for kernel in self.kernels[:-1]),
        )
        return ModelShape(len(self.kernels[-1]) - layers[-1], layers)

    def logits(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Compute the logit for each row-aligned pair of user and item embeddings.

        The summation order is fixed, so equal embeddings give bitwise-identical logits on any machine.
        The faster methods below may differ by rounding error, so this method is used to resolve their near-ties.
        """
        num_factors = self.shape.factors
        logits = np.empty(len(users))
        for chunk in iter_slices(len(users), self._chunk_pairs):
            user, item = users[chunk].T, items[chunk].T
            activations = np.concatenate([user[num_factors:], item[num_factors:]])
            for kernel, bias in zip(self.kernels[:-1], self.biases[:-1], strict=True):
                activations = np.maximum(
                    _deterministic_affine(activations, kernel, bias), 0.0
                )
            activations = np.concatenate(
                [user[:num_factors] * item[:num_factors], activations]
            )
            logits[chunk] = _deterministic_affine(
                activations, self.kernels[-1], self.biases[-1]
            )[0]
        return logits

    def project(self, side: str, embeddings: np.ndarray) -> ProjectedEmbeddings:
        """Precompute each embedding's pair-independent terms; the first layer is a sum of a user and an item term."""
        num_factors = self.shape.factors
        factors = np.ascontiguousarray(embeddings[:, :num_factors].T)
        hidden = self._first_kernel(side).T @ embeddings[:, num_factors:].T
        if side == USER:
            return ProjectedEmbeddings(
                factors * self.kernels[-1][:num_factors],
                hidden + self.biases[0][:, None],
            )
        return ProjectedEmbeddings(factors, hidden)

    def grid_logits(
        self, left: ProjectedEmbeddings, right: ProjectedEmbeddings
    ) -> np.ndarray:
        """Compute the all-pairs logit matrix, with ``left`` embeddings as rows and ``right`` embeddings as columns."""
        logits = left.factors.T @ right.factors
        for columns in iter_slices(logits.shape[1], self._chunk_pairs):
            for rows in iter_slices(len(logits), self._chunk_pairs // logits.shape[1]):
                logits[rows, columns] += self._hidden_share(
                    left.hidden[:, rows, None] + right.hidden[:, None, columns]
                )
        return logits

    def list_logits(
        self,
        users: ProjectedEmbeddings,
        items: ProjectedEmbeddings,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Compute each user's candidate logits. Row n of ``candidates`` holds user n's indices into ``items``."""
        if candidates.shape[1] >= self._chunk_pairs:
            return self._long_list_logits(users, items, candidates)
        logits = np.empty(candidates.shape)
        for rows in iter_slices(
            len(candidates), self._chunk_pairs // candidates.shape[1]
        ):
            factors, preactivations = items.take(candidates[rows])
            preactivations += users.hidden[:, rows, None]
            logits[rows] = np.einsum(
                "fl,fls->ls", users.factors[:, rows], factors
            ) + self._hidden_share(preactivations)
        return logits

    def gradients(
        self,
        embeddings: Mapping[str, np.ndarray],
        indices: Mapping[str, np.ndarray],
        labels: np.ndarray,
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the summed cross-entropy of a batch and its gradient with respect to every tensor.

        For each side, ``embeddings`` holds the batch's embeddings and ``indices`` maps each example to its row.
        """
        num_factors = self.shape.factors
        output_layer = len(self.kernels)
        projected = {side: self.project(side, embeddings[side]) for side in SIDES}
        proj_grads = {
            side: ProjectedEmbeddings(*map(np.zeros_like, projected[side]))
            for side in SIDES
        }
        gradients = {
            name: np.zeros_like(tensor) for name, tensor in self.tensors().items()
        }
        loss = 0.0
        for chunk in iter_slices(
            len(labels), max(self._chunk_pairs, _MIN_EXAMPLES_PER_CHUNK)
        ):
            user, item = (projected[side].take(indices[side][chunk]) for side in SIDES)
            activations = self._hidden_signals(user.hidden + item.hidden)
            logits = (user.factors * item.factors).sum(axis=0) + self._output_share(
                activations[-1]
            )
            loss += cross_entropy(logits, labels[chunk]).sum(dtype=np.float64)

            logit_grads = np.exp(-np.logaddexp(0.0, -logits)) - labels[chunk]
            gradients[f"bias_{output_layer}"] += logit_grads.sum()
            gradients[f"kernel_{output_layer}"][num_factors:, 0] += (
                activations[-1] @ logit_grads
            )
            hidden_grads = (
                self.kernels[-1][num_factors:] * logit_grads * (activations[-1] > 0)
            )
            for layer in range(output_layer - 1, 1, -1):
                inputs = activations[layer - 2]
                gradients[f"kernel_{layer}"] += inputs @ hidden_grads.T
                gradients[f"bias_{layer}"] += hidden_grads.sum(axis=1)
                hidden_grads = (self.kernels[layer - 1] @ hidden_grads) * (inputs > 0)
            for side, other in ((USER, item), (ITEM, user)):
                _scatter_add_columns(
                    proj_grads[side].factors,
                    indices[side][chunk],
                    other.factors * logit_grads,
                )
                _scatter_add_columns(
                    proj_grads[side].hidden, indices[side][chunk], hidden_grads
                )

        # Backpropagate the accumulated projection gradients through project().
        user_grads = proj_grads[USER]
        gradients["kernel_1"] = np.concatenate(
            [
                (proj_grads[side].hidden @ embeddings[side][:, num_factors:]).T
                for side in SIDES
            ]
        )
        gradients["bias_1"] += user_grads.hidden.sum(axis=1)
        gradients[f"kernel_{output_layer}"][:num_factors, 0] = (
            user_grads.factors * embeddings[USER][:, :num_factors].T
        ).sum(axis=1)
        proj_grads[USER] = ProjectedEmbeddings(
            user_grads.factors * self.kernels[-1][:num_factors], user_grads.hidden
        )
        for side in SIDES:
            gradients[side] = np.concatenate(
                [
                    proj_grads[side].factors,
                    self._first_kernel(side) @ proj_grads[side].hidden,
                ]
            ).T
        return float(loss), gradients

    @property
    def _chunk_pairs(self) -> int:
        return max(_VALUES_PER_CHUNK // max(len(kernel) for kernel in self.kernels), 1)

    def _long_list_logits(
        self,
        users: ProjectedEmbeddings,
        items: ProjectedEmbeddings,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Score one user at a time, skipping ReLU units that are 0 for every candidate, as they contribute nothing."""
        factors, hidden = (np.ascontiguousarray(matrix.T) for matrix in items)
        kernels = [*self.kernels[1:-1], self.kernels[-1][self.shape.factors :]]
        logits = np.empty(candidates.shape)
        for row, item_indices in enumerate(candidates):
            unique_indices, inverse = np.unique(item_indices, return_inverse=True)
            linear_output = hidden.take(unique_indices, axis=0)
            for bias, kernel in zip(
                [users.hidden[:, row], *self.biases[1:-1]], kernels, strict=True
            ):
                active = np.flatnonzero(~(linear_output.max(axis=0) + bias <= 0))
                activations = (
                    linear_output
                    if len(active) == len(bias)
                    else linear_output.take(active, axis=1)
                )
                activations += bias[active]
                linear_output = (
                    np.maximum(activations, 0.0, out=activations) @ kernel[active]
                )
            dot_products = factors.take(unique_indices, axis=0) @ users.factors[:, row]
            logits[row] = (dot_products + linear_output[:, 0] + self.biases[-1][0])[
                inverse
            ]
        return logits

    def _first_kernel(self, side: str) -> np.ndarray:
        return np.split(self.kernels[0], 2)[SIDES.index(side)]

    def _hidden_signals(self, preactivations: np.ndarray) -> list[np.ndarray]:
        """Return each hidden layer's activations, one column per pair. Overwrites the first-layer ``preactivations``."""
        activations = [np.maximum(preactivations, 0.0, out=preactivations)]
        for kernel, bias in zip(self.kernels[1:-1], self.biases[1:-1], strict=True):
            linear_output = kernel.T @ activations[-1]
            linear_output += bias[:, None]
            activations.append(np.maximum(linear_output, 0.0, out=linear_output))
        return activations

    def _output_share(self, last_hidden: np.ndarray) -> np.ndarray:
        return (
            self.kernels[-1][-len(last_hidden) :, 0] @ last_hidden + self.biases[-1][0]
        )

    def _hidden_share(self, preactivations: np.ndarray) -> np.ndarray:
        activations = self._hidden_signals(
            preactivations.reshape(len(preactivations), -1)
        )
        return self._output_share(activations[-1]).reshape(preactivations.shape[1:])


def cross_entropy(logits: np.ndarray, labels: np.ndarray | bool) -> np.ndarray:
    """Compute element-wise binary cross-entropy from logits. Numerically stable for large logits."""
    signed_logits = np.where(labels, -logits, logits)
    return np.maximum(signed_logits, 0.0) + np.log1p(np.exp(-np.abs(signed_logits)))


def tie_tolerance(logits: np.ndarray) -> np.ndarray:
    """Return the tolerance for detecting near-ties with the given logits, set well above any rounding error."""
    return 1e-9 * (1.0 + np.abs(logits))


def _deterministic_affine(
    inputs: np.ndarray, kernel: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    sums = np.zeros((kernel.shape[1], inputs.shape[1]))
    for weights, values in zip(kernel, np.ascontiguousarray(inputs), strict=True):
        sums += weights[:, None] * values
    return sums + bias[:, None]


def _scatter_add_columns(
    totals: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> None:
    for total, row in zip(totals, values, strict=True):
        np.add.at(total, columns, row)
