"""Small feed-forward regression networks trained data-parallel on Spark.

Parameters live on the Spark driver (a few hundred numbers).  Each training
step ships them to the executors, which compute loss and gradient sums (or
run local optimiser steps) over their partitions of the cached training
rows in ``mapInPandas``; only parameter-sized vectors come back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from empirica.operators.moments import sum_vectors

def _logistic(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(np.negative(z, out=z), out=z)
    z += 1.0
    return np.reciprocal(z, out=z)


# Each activation, which may overwrite its argument, and its slope in terms of its value.
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0.0, out=z), lambda a: a > 0),
    "logistic": (_logistic, lambda a: a * (1.0 - a)),
}


class Network:
    """Layer sizes, activation and (un)flattening of the parameter vector.

    Sums over rows are computed in the precision of ``X``.
    """

    def __init__(self, sizes: list[int], activation: str, l2: float = 1e-4):
        self.sizes, self.activation, self.l2 = sizes, activation, l2
        self.shapes = [(a, b) for a, b in zip(sizes[:-1], sizes[1:])]
        self.n_params = sum(a * b + b for a, b in self.shapes)
        self.decay = np.concatenate([np.r_[np.full(a * b, l2), np.zeros(b)] for a, b in self.shapes])

    def init(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        parts = []
        for fan_in, fan_out in self.shapes:
            factor = 2.0 if self.activation == "logistic" else 6.0
            bound = np.sqrt(factor / (fan_in + fan_out))
            parts += [rng.uniform(-bound, bound, fan_in * fan_out),
                      rng.uniform(-bound, bound, fan_out)]
        return np.concatenate(parts)

    def unpack(self, theta: np.ndarray):
        layers, at = [], 0
        for a, b in self.shapes:
            W = theta[at:at + a * b].reshape(a, b)
            at += a * b
            layers.append((W, theta[at:at + b]))
            at += b
        return layers

    def _outputs(self, layers, X: np.ndarray) -> list[np.ndarray]:
        """The inputs and the values of all hidden layers, one row per unit."""
        act, hs = ACTIVATIONS[self.activation][0], [X.T]
        for W, b in layers[:-1]:
            z = W.T @ hs[-1]
            z += b[:, None]
            hs.append(act(z))
        return hs

    def predict(self, theta: np.ndarray, X: np.ndarray) -> np.ndarray:
        layers = self.unpack(theta)
        W, b = layers[-1]
        return W[:, 0] @ self._outputs(layers, X)[-1] + b

    def loss_grad_sums(self, theta: np.ndarray, X: np.ndarray, y: np.ndarray):
        """Sum over rows of 1/2 squared error, and its gradient (no penalty)."""
        slope, layers = ACTIVATIONS[self.activation][1], self.unpack(theta.astype(X.dtype, copy=False))
        hs = self._outputs(layers, X)
        W, b = layers[-1]
        err = W[:, 0] @ hs[-1] + b - y
        gradient = np.empty(self.n_params)
        parts, delta = self.unpack(gradient), err.astype(X.dtype, copy=False)[None, :]
        for li in range(len(layers) - 1, -1, -1):
            gW, gb = parts[li]
            gW[:] = hs[li] @ delta.T
            gb[:] = delta.sum(axis=1)
            if li > 0:
                delta = layers[li][0] @ delta
                delta *= slope(hs[li])
        return 0.5 * float(err @ err), gradient

    def curvature_sums(self, theta: np.ndarray, X: np.ndarray) -> np.ndarray:
        """Sum over rows of the outer product of the output's gradient with itself (Gauss-Newton)."""
        slope, layers = ACTIVATIONS[self.activation][1], self.unpack(theta.astype(X.dtype, copy=False))
        hs, delta = self._outputs(layers, X), np.ones((1, len(X)), X.dtype)
        gradients, end = np.empty((self.n_params, len(X)), X.dtype), self.n_params
        for li in range(len(layers) - 1, -1, -1):
            a, b = self.shapes[li]
            gradients[end - b:end] = delta
            np.multiply(hs[li][:, None], delta, out=gradients[end - b - a * b:end - b].reshape(a, b, -1))
            end -= a * b + b
            if li > 0:
                delta = layers[li][0] @ delta
                delta *= slope(hs[li])
        return gradients @ gradients.T

    def penalty(self, theta: np.ndarray, n: int):
        """L2 penalty on weights (not biases), scaled like the mean loss."""
        gradient = self.decay * theta / n
        return 0.5 * float(theta @ gradient), gradient


def _kept_blocks(train: DataFrame, features: list[str]) -> DataFrame:
    """Features (in single precision) and ``y`` as blocks of numbers, which every pass reads without handling single rows.

    They stay in the executors' memory, or on their disks where that is full.  The blocks are dealt evenly to as many
    partitions as tasks run at once, however the rows were laid out: a pass takes as long as its largest task.
    """
    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"x": [pdf[features].to_numpy(np.float32).tobytes()], "y": [pdf["y"].to_numpy(float).tobytes()]})
    blocks = train.select(*features, "y").mapInPandas(pack, "x binary, y binary")
    return blocks.repartition(train.sparkSession.sparkContext.defaultParallelism).persist()


def _blocks(batches, features: int):
    for pdf in batches:
        for x, y in zip(pdf["x"], pdf["y"]):
            yield np.frombuffer(x, np.float32).reshape(-1, features), np.frombuffer(y)


def _pieces(batches, features: int, rows: int = 2000):
    """Features and outcomes of the blocks, in pieces small enough for the processor's cache."""
    for X, y in _blocks(batches, features):
        for lo in range(0, len(y), rows):
            yield X[lo:lo + rows], y[lo:lo + rows]


def distributed_loss_grad(net: Network, blocks: DataFrame, theta, n):
    """Mean loss and gradient over all training rows (one Spark job)."""
    def measure(batches):
        total = np.zeros(net.n_params + 1)
        for X, y in _pieces(batches, net.sizes[0]):
            loss, grad = net.loss_grad_sums(theta, X, y)
            total[0] += loss
            total[1:] += grad
        return total
    loss, *grad = sum_vectors(blocks, measure) / n
    grad = np.array(grad)
    pl, pg = net.penalty(theta, n)
    return loss + pl, grad + pg


def distributed_curvature(net: Network, blocks: DataFrame, theta, n):
    """Eigenvalues and eigenvectors of the mean Gauss-Newton matrix over all training rows (one Spark job)."""
    upper = np.triu_indices(net.n_params)

    def measure(batches):
        total = np.zeros((net.n_params, net.n_params))
        for X, _ in _pieces(batches, net.sizes[0]):
            total += net.curvature_sums(theta, X)
        return total[upper]
    matrix = np.zeros((net.n_params, net.n_params))
    matrix[upper] = sum_vectors(blocks, measure) / n
    values, vectors = np.linalg.eigh(matrix, UPLO="U")
    return np.maximum(values, 0), vectors


def train_lbfgs(net: Network, train: DataFrame, features: list[str], n: int,
                seed: int = 0, max_iter: int = 1000, memory: int = 10, tol: float = 1e-5):
    """Full-batch L-BFGS with backtracking line search; one job per evaluation.

    Every ``memory`` steps, the method starts anew from the damped Gauss-Newton
    matrix instead of a multiple of the identity.  It then needs about a tenth of the passes over the rows.
    """
    blocks, theta = _kept_blocks(train, features), net.init(seed)
    f, g = distributed_loss_grad(net, blocks, theta, n)
    S, Y, age, damping = [], [], memory, 1e-2
    for _ in range(max_iter):
        if age >= memory:
            values, vectors = distributed_curvature(net, blocks, theta, n)
            S, Y, age = [], [], 0
        age += 1
        q = g.copy()
        alphas = []
        for s, yv in reversed(list(zip(S, Y))):
            a = (s @ q) / (yv @ s)
            alphas.append(a)
            q -= a * yv
        q = vectors @ ((vectors.T @ q) / (values + damping))
        for (s, yv), a in zip(zip(S, Y), reversed(alphas)):
            q += s * (a - (yv @ q) / (yv @ s))
        d, step = -q, 1.0
        for _ in range(30):
            cand = theta + step * d
            fc, gc = distributed_loss_grad(net, blocks, cand, n)
            if fc <= f + 1e-4 * step * (g @ d):
                break
            step *= 0.3
        else:
            if not S:
                break  # not even the damped Gauss-Newton step improves: a minimum up to rounding
            age = memory
            continue
        damping = max(damping / 2, 1e-7) if step == 1.0 else min(damping * 4, 10.0)
        s, yv = cand - theta, gc - g
        if yv @ s > 1e-12:
            S.append(s)
            Y.append(yv)
        converged = abs(f - fc) <= tol * max(1.0, abs(f))
        theta, f, g = cand, fc, gc
        if converged:
            break
    blocks.unpersist()
    return theta


def train_adam_averaged(net: Network, train: DataFrame, features: list[str],
                        seed: int = 0, max_passes: int = 1000, local_passes: int = 8,
                        batch_size: int = 200, lr: float = 0.01, tol: float = 1e-4):
    """Adam on mini-batches inside each partition, parameters averaged per round.

    Each round is one Spark job: every partition starts from the current
    parameters and passes ``local_passes`` times over each block of
    its rows; the Spark driver takes the row-weighted average (local SGD with
    periodic averaging).  Training ends after two rounds without a loss lower
    by the share ``tol``, or after ``max_passes``.
    """
    blocks, theta, best, stale = _kept_blocks(train, features), net.init(seed), np.inf, 0
    for rnd in range(max_passes // local_passes):
        def part(batches, start=theta, rnd=rnd):
            th, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
            step, rows, loss = 0, 0, 0.0
            for X, y in _blocks(batches, len(features)):
                X, n = X.astype(float), len(y)
                rng = np.random.default_rng([seed, rnd, n])
                for k in range(local_passes):
                    order = rng.permutation(n)
                    mixed, outcomes = X[order], y[order]
                    for lo in range(0, n, batch_size):
                        value, grad = net.loss_grad_sums(th, mixed[lo:lo + batch_size], outcomes[lo:lo + batch_size])
                        grad += net.decay * th
                        grad /= min(batch_size, n - lo)
                        step += 1
                        m += 0.1 * (grad - m)
                        v += 0.001 * (grad * grad - v)
                        th -= lr / (1 - 0.9 ** step) * m / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                        loss += value if k == local_passes - 1 else 0.0
                rows += n
            return np.r_[rows, loss, th * rows] if rows else None
        total, loss, *theta = sum_vectors(blocks, part)
        theta, loss = np.array(theta) / total, loss / total
        stale = 0 if loss < best * (1 - tol) else stale + 1
        best = min(best, loss)
        if stale == 2:
            break
    blocks.unpersist()
    return theta


def predict_frame(net: Network, theta, rows: DataFrame, features: list[str],
                  key: str) -> DataFrame:
    def part(batches):
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            yield pd.DataFrame({key: pdf[key], "prediction": net.predict(theta, X)})
    return rows.mapInPandas(part, f"{key} long, prediction double")
