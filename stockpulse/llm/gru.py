"""A small bidirectional gated recurrent network in numpy.

Arrays are laid out ``[steps, features, batch]``, so that every gate is one
contiguous block. The squashing function is softsign, ``x / (1 + |x|)``: it has
tanh's shape at a sixth of its cost. Training runs backpropagation through time
and Adam; scoring keeps only what the next step needs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adam over a dictionary of arrays that are updated in place; ``decay`` names
    those that also shrink towards zero, and how fast."""

    def __init__(self, params: dict[str, np.ndarray], rate: float, decay: dict[str, float] | None = None):
        self.params, self.rate, self.t, self.decay = params, rate, 0, decay or {}
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray], clip: float = 1.0) -> None:
        self.t += 1
        norm = float(np.sqrt(sum(float((g * g).sum()) for g in grads.values())))
        scale = min(1.0, clip / (norm + 1e-12))
        rate = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        for k, g in grads.items():
            g = g * scale
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            if k in self.decay:
                self.params[k] *= 1 - self.rate * self.decay[k]
            self.params[k] -= rate * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)


def initial(rng: np.random.Generator, features: int, units: int) -> dict[str, np.ndarray]:
    """Weights of both directions (``f``orward, ``b``ackward): input, state, bias.
    The gates lie side by side: reset, update, candidate."""
    out = {}
    for d in "fb":
        out[f"W{d}"] = (rng.normal(size=(features, 3 * units)) / np.sqrt(features)).astype(np.float32)
        out[f"U{d}"] = (rng.normal(size=(units, 3 * units)) / np.sqrt(units)).astype(np.float32)
        out[f"c{d}"] = np.zeros(3 * units, np.float32)
    return out


def _squash(x: np.ndarray) -> np.ndarray:
    y = np.abs(x)
    y += 1
    x /= y
    return x


def states(gates: Callable[[int], np.ndarray], steps: int, batch: int, U: np.ndarray, direction: str,
           keep: list | None = None) -> np.ndarray:
    """States of one direction. ``gates(t)`` is the inputs' share of the gates at step
    ``t``, ``[3 * units, batch]``, which may be overwritten; ``keep`` collects what the
    backward pass needs."""
    n = len(U)
    UT = np.ascontiguousarray(U.T)
    out = np.empty((steps, n, batch), np.float32)
    h = np.zeros((n, batch), np.float32)
    u = np.empty((3 * n, batch), np.float32)
    for t in range(steps) if direction == "f" else range(steps - 1, -1, -1):
        a = gates(t)
        np.matmul(UT, h, out=u)
        rz = a[: 2 * n]
        rz += u[: 2 * n]
        _squash(rz)
        rz *= 0.5
        rz += 0.5
        r, z = rz[:n], rz[n:]
        c = r * u[2 * n :]
        c += a[2 * n :]
        _squash(c)
        if keep is not None:
            keep.append((t, h, r, z, c, u[2 * n :].copy()))
        new = np.subtract(h, c, out=out[t])
        new *= z
        new += c
        h = new
    return out


def both_states(x: np.ndarray, p: dict[str, np.ndarray], keep: dict | None = None) -> np.ndarray:
    """What lies before and after each position, ``[steps, 2 * units, batch]``, for inputs
    ``[steps, features, batch]``."""
    parts = []
    for d in "fb":
        WT, c = np.ascontiguousarray(p[f"W{d}"].T), p[f"c{d}"][:, None]
        kept = None if keep is None else keep.setdefault(d, [])
        parts.append(states(lambda t, WT=WT, c=c: WT @ x[t] + c, len(x), x.shape[2], p[f"U{d}"], d, kept))
    return np.concatenate(parts, axis=1)


def backward(x: np.ndarray, d_states: np.ndarray, p: dict[str, np.ndarray], keep: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights and of the inputs, given those of the states."""
    grads, dx = {}, np.zeros_like(x)
    n = d_states.shape[1] // 2
    for i, d in enumerate("fb"):
        U, W = p[f"U{d}"], p[f"W{d}"]
        dU, dW, db = np.zeros_like(U), np.zeros_like(W), np.zeros_like(p[f"c{d}"])
        dh = np.zeros((n, x.shape[2]), np.float32)
        da = np.empty((3 * n, x.shape[2]), np.float32)
        for t, h, r, z, c, uc in reversed(keep[d]):
            dh = dh + d_states[t, i * n : (i + 1) * n]
            dc = dh * (1 - z) * (1 - np.abs(c)) ** 2
            da[:n] = dc * uc * 0.5 * (1 - np.abs(2 * r - 1)) ** 2
            da[n : 2 * n] = dh * (h - c) * 0.5 * (1 - np.abs(2 * z - 1)) ** 2
            da[2 * n :] = dc
            dW += x[t] @ da.T
            db += da.sum(1)
            dx[t] += W @ da
            da[2 * n :] *= r
            dU += h @ da.T
            dh = dh * z + U @ da
        grads |= {f"U{d}": dU, f"W{d}": dW, f"c{d}": db}
    return grads, dx
