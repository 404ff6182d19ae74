"""A small dense feed-forward network in NumPy, used inside Spark tasks.

Parameters and optimizer state are flat float64 vectors so that Spark can move
and average them between epochs; the layer sizes say how to unpack them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Architecture:
    sizes: tuple[int, ...]          # input, hidden..., output
    hidden_activation: str = "relu"
    output: str = "softmax"         # "softmax" (cross-entropy) or "linear" (squared error)

    @property
    def n_params(self) -> int:
        return sum(a * b + b for a, b in zip(self.sizes[:-1], self.sizes[1:]))

    def unpack(self, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, k = [], 0
        for a, b in zip(self.sizes[:-1], self.sizes[1:]):
            w = flat[k:k + a * b].reshape(a, b)
            k += a * b
            out.append((w, flat[k:k + b]))
            k += b
        return out

    def init(self, seed: int) -> np.ndarray:
        """Glorot-uniform weights and zero biases."""
        rng = np.random.default_rng(seed)
        parts = []
        for a, b in zip(self.sizes[:-1], self.sizes[1:]):
            limit = np.sqrt(6.0 / (a + b))
            parts += [rng.uniform(-limit, limit, size=a * b), np.zeros(b)]
        return np.concatenate(parts)

    def forward(self, flat: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
        layers = self.unpack(flat)
        acts, h = [x], x
        for i, (w, b) in enumerate(layers):
            z = h @ w + b
            if i < len(layers) - 1:
                h = np.maximum(z, 0.0)
            elif self.output == "softmax":
                z = z - z.max(axis=1, keepdims=True)
                e = np.exp(z)
                h = e / e.sum(axis=1, keepdims=True)
            else:
                h = z
            acts.append(h)
        return h, acts

    def loss_and_grad(self, flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean loss over the batch and its gradient."""
        out, acts = self.forward(flat, x)
        n = x.shape[0]
        if self.output == "softmax":
            loss = float(-np.mean(np.sum(y * np.log(np.clip(out, 1e-12, 1.0)), axis=1)))
            delta = (out - y) / n
        else:
            diff = out - y
            loss = float(np.mean(np.sum(diff * diff, axis=1)))
            delta = 2.0 * diff / n
        layers = self.unpack(flat)
        grads = []
        for i in range(len(layers) - 1, -1, -1):
            w, _ = layers[i]
            h_prev = acts[i]
            grads.append((h_prev.T @ delta, delta.sum(axis=0)))
            if i > 0:
                delta = (delta @ w.T) * (acts[i] > 0)
        grads.reverse()
        return loss, np.concatenate([g for gw, gb in grads for g in (gw.ravel(), gb)])


@dataclass(frozen=True)
class Optimizer:
    """RMSprop or Adam with their usual default settings."""
    kind: str = "adam"
    lr: float = 0.001
    rho: float = 0.9
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    def state_size(self, n_params: int) -> int:
        return n_params if self.kind == "rmsprop" else 2 * n_params + 1

    def init_state(self, n_params: int) -> np.ndarray:
        return np.zeros(self.state_size(n_params))

    def step(self, params: np.ndarray, grad: np.ndarray, state: np.ndarray) -> None:
        n = params.size
        if self.kind == "rmsprop":
            state[:] = self.rho * state + (1 - self.rho) * grad * grad
            params -= self.lr * grad / (np.sqrt(state) + self.eps)
            return
        m, v = state[:n], state[n:2 * n]
        state[2 * n] += 1
        t = state[2 * n]
        m[:] = self.beta1 * m + (1 - self.beta1) * grad
        v[:] = self.beta2 * v + (1 - self.beta2) * grad * grad
        lr_t = self.lr * np.sqrt(1 - self.beta2 ** t) / (1 - self.beta1 ** t)
        params -= lr_t * m / (np.sqrt(v) + self.eps)
