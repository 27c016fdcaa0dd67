"""A small causal self-attention network in NumPy, with manual backpropagation.

A window of tokens is embedded, and each position attends to itself and earlier positions, with a learned relative
position bias. The embedding and its attention context vector pass through one hidden layer into a softmax. The first
``overlap`` positions of a window are not scored, since the previous window has already scored them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_EXPONENT = 40.0
# The float32 bit pattern of 1.0, and the increment to a bit pattern that doubles its value.
_BITS_OF_ONE = 127 << 23
_BITS_PER_DOUBLING = 1 << 23


def quick_exp(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` by linear interpolation between powers of two (Schraudolph, 1999). Overwrites ``exponents``.

    The result is at most 6.2% too large, and a softmax based on it still sums to one. ``np.exp`` is not vectorised
    on every CPU, and without vectorisation it takes as long as the rest of the network combined.
    """
    exponents.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=exponents)
    exponents *= _BITS_PER_DOUBLING / math.log(2)
    bits = exponents.astype(np.int32)
    bits += _BITS_OF_ONE
    return bits.view(np.float32)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, multiplying by a vector of ones is faster than ``np.sum``."""
    return (
        values.reshape(-1, values.shape[2]) @ np.ones(values.shape[2], values.dtype)
    ).reshape(values.shape[:2])


def _group_windows(values: np.ndarray) -> np.ndarray:
    """Reshape into groups of up to eight windows. Matmuls of that size need no packing and are twice as fast."""
    return values.reshape(
        -1, math.gcd(len(values), 8) * values.shape[1], values.shape[2]
    )


def _dense(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (_group_windows(values) @ weights).reshape(len(values), values.shape[1], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_group_windows(left).mT @ _group_windows(right)).sum(axis=0)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. With the defaults, training takes 1-2 microseconds per token on a single core."""

    inputs: int = 1024
    classes: int = 96
    width: int = 16
    hidden: int = 32
    window: int = 32
    overlap: int = 8

    @property
    def stride(self) -> int:
        return self.window - self.overlap

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "distance": (self.window,),
            "own": (self.width, self.hidden),
            "gathered": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
        }

    def unpack(self, parameters: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into reshaped views, keyed by name."""
        chunks = np.split(
            parameters,
            np.cumsum([math.prod(shape) for shape in self.shapes.values()])[:-1],
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(self.shapes.items(), chunks, strict=True)
        }

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Randomly initialise parameters so that the network predicts roughly ``class_priors`` for any input."""
        size = sum(map(math.prod, self.shapes.values()))
        parameters = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        weights = self.unpack(parameters)
        weights["distance"][:] = -np.log1p(np.abs(np.arange(self.window) - 1))
        weights["output"] *= 0.1
        weights["output"][0] = np.log(class_priors)
        return parameters


class Network:
    """A batched model: ``inputs`` has one window per row, and ``targets`` the next class at each scored position."""

    def __init__(
        self,
        architecture: Architecture,
        parameters: np.ndarray,
        exp: Callable = quick_exp,
    ):
        self.architecture = architecture
        self.parameters = parameters.copy()
        self._exp = exp
        self.gradient = np.zeros_like(parameters)
        self._energy = np.zeros_like(parameters)
        self._steps = 0
        self._named, self._slopes = architecture.unpack(
            self.parameters
        ), architecture.unpack(self.gradient)
        distances = np.arange(architecture.overlap, architecture.window)[
            :, None
        ] - np.arange(architecture.window)
        self._distances = np.maximum(distances, 0)
        self._visible = (distances >= 0).astype(parameters.dtype)
        self._zeros = np.zeros(
            (architecture.stride, architecture.hidden), parameters.dtype
        )
        # View the embedding gradient as complex numbers so the scatter-add updates two adjacent entries at once.
        self._pairs = self._slopes["embedding"].view(
            np.result_type(parameters, np.complex64)
        )
        self._pair_numbers = np.arange(self._pairs.size).reshape(self._pairs.shape)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the activations. Both softmaxes are left unnormalised, since it is cheaper to divide downstream."""
        weights = self._named
        embeds = weights["embedding"].take(inputs, axis=0)
        keys = embeds.mT.copy()
        scored_embeds = embeds[:, self.architecture.overlap :].copy()
        queries = _dense(scored_embeds, weights["query"])
        attention = self._exp(queries @ keys)
        attention *= np.exp(weights["distance"]).take(self._distances) * self._visible
        scale = np.repeat(1 / _row_sums(attention), scored_embeds.shape[2]).reshape(
            scored_embeds.shape
        )
        context = attention @ embeds
        context *= scale

        hidden = _dense(scored_embeds, weights["own"])
        hidden += _dense(context, weights["gathered"])
        # Fix the first hidden unit at 1 so that its output weights act as per-class biases.
        hidden[:, :, 0] = 1
        np.maximum(hidden, self._zeros, out=hidden)
        exp_logits = self._exp(_dense(hidden, weights["output"]))
        return (
            embeds,
            keys,
            scored_embeds,
            queries,
            attention,
            scale,
            context,
            hidden,
            exp_logits,
            _row_sums(exp_logits).ravel(),
        )

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return targets.ravel() + np.arange(
            0, targets.size * self.architecture.classes, self.architecture.classes
        )

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        *_, exp_logits, sum_exp = self._forward(inputs)
        return np.log(exp_logits.take(self._cells(targets)) / sum_exp).reshape(
            targets.shape
        )

    def backward(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        """Compute ``gradient`` for the negative log-likelihood, summed over the targets selected by ``loss_mask``."""
        (
            embeds,
            keys,
            scored_embeds,
            queries,
            attention,
            scale,
            context,
            hidden,
            grad_logits,
            sum_exp,
        ) = self._forward(inputs)
        grads = self._slopes
        weights_t = {
            name: self._named[name].T.copy()
            for name in ("query", "own", "gathered", "output")
        }
        grad_logits.ravel()[self._cells(targets)] -= sum_exp
        grad_scale = np.repeat(loss_mask.ravel() / sum_exp, hidden.shape[2]).reshape(
            hidden.shape
        )
        grad_scale *= (hidden > 0).astype(hidden.dtype)
        hidden *= grad_scale
        grads["output"][:] = _sum_outer_products(hidden, grad_logits)
        weights_t["output"][:, 0] = 0
        grad_hidden = _dense(grad_logits, weights_t["output"])
        grad_hidden *= grad_scale
        grads["own"][:], grads["gathered"][:] = _sum_outer_products(
            scored_embeds, grad_hidden
        ), _sum_outer_products(context, grad_hidden)

        grad_context = _dense(grad_hidden, weights_t["gathered"])
        grad_context *= scale
        context *= grad_context
        grad_scores = grad_context @ keys
        grad_scores -= _row_sums(context)[:, :, None]
        grad_scores *= attention
        grads["distance"][:] = np.bincount(
            self._distances.ravel(), grad_scores.sum(axis=0).ravel()
        )
        grad_queries = grad_scores @ embeds
        grads["query"][:] = _sum_outer_products(scored_embeds, grad_queries)

        grad_embeds = attention.mT @ grad_context
        grad_embeds += grad_scores.mT @ queries
        grad_scored_embeds = _dense(grad_hidden, weights_t["own"])
        grad_scored_embeds += _dense(grad_queries, weights_t["query"])
        grad_embeds[:, self.architecture.overlap :] += grad_scored_embeds
        self._pairs[:] = 0
        pair_indices = self._pair_numbers.take(inputs, axis=0)
        np.add.at(
            self._pairs.ravel(),
            pair_indices.ravel(),
            grad_embeds.view(self._pairs.dtype).ravel(),
        )

    def step(
        self, learning_rate: float, beta: float = 0.99, decay_steps: int = 100
    ) -> None:
        """Apply one bias-corrected RMSProp update using ``gradient``.

        The learning rate follows an inverse square root schedule, so the same value suits short and long runs.
        """
        learning_rate /= math.sqrt(1 + self._steps / decay_steps)
        self._steps += 1
        self._energy *= beta
        # The epsilon keeps the accumulator for unused embedding rows from decaying to subnormals, which are slow.
        self._energy += self.gradient**2 + 1e-6
        effective_steps = (1 - beta**self._steps) / (1 - beta)
        self.parameters -= (
            learning_rate
            * math.sqrt(effective_steps)
            * self.gradient
            / np.sqrt(self._energy)
        )
