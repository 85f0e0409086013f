"""Non-linear regressors: kernel support-vector regression and a one-hidden-layer
neural network.

* Support-vector regression with a radial kernel is fitted in the span of landmark rows (Nystroem's method):
  with K the kernel among landmarks, z(x) = K^(-1/2) k(x) makes the model linear in z, and exact where every row is a
  landmark.  The epsilon-insensitive loss is smoothed less and less; each smoothed loss takes a few Newton steps, whose
  second derivatives come from the rows near the edge of the tube alone.  The duality gap of the problem without any
  smoothing is measured at the end: the objective is at most that much above the best one.
* The network has one ReLU layer, a squared loss with an L2 penalty and standardised inputs.  It is trained on all rows
  at a time by L-BFGS or in mini-batches by Adam, and can go on from an earlier network.

Both take one small job over packed rows for each step.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemine.operators.blocks import Blocks
from tablemine.operators.optimize import adam, lbfgs, newton


# ---------------------------------------------------------------- shared helpers

def _score(rows: DataFrame, fn, out: str) -> DataFrame:
    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())])
    return rows.mapInPandas(fn, schema)


def _standardiser(train: DataFrame, features: str, p: int) -> tuple[np.ndarray, np.ndarray]:
    aggs = []
    for i in range(p):
        v = F.col(features).getItem(i)
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    st = train.agg(*aggs).first()
    mean = np.array([st[f"m{i}"] or 0.0 for i in range(p)])
    sd = np.array([st[f"s{i}"] or 0.0 for i in range(p)])
    sd[sd == 0] = 1.0
    return mean, sd


# ---------------------------------------------------------------- kernel SVR

LANDMARKS = 256
# Widths over which the loss is smoothed, one after the other, as shares of the labels' spread.
SMOOTHING = (1.0, 0.1, 0.01, 0.001)


@dataclass
class KernelSVR:
    """f(x) = sum coef_i exp(-gamma |x - landmark_i|^2) + intercept; ``gap`` bounds how far the fit is from the best one."""

    landmarks: np.ndarray
    gamma: float
    coef: np.ndarray
    intercept: float
    objective: float
    gap: float

    def predict(self, rows: DataFrame, features: str, out: str = "prediction") -> DataFrame:
        """Score rows in parallel (NumPy per Arrow batch); adds ``out``."""
        def run(batches):
            for pdf in batches:
                x = np.vstack(pdf[features].to_numpy()).astype(float) if len(pdf) else np.zeros((0, self.landmarks.shape[1]))
                yield pdf.assign(**{out: radial_kernel(x, self.landmarks, self.gamma) @ self.coef + self.intercept})
        return _score(rows, run, out)


def radial_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    far = a @ (-2 * b.T)
    far += (a * a).sum(axis=1)[:, None]
    far += (b * b).sum(axis=1)
    np.maximum(far, 0, out=far)
    far *= -gamma
    return np.exp(far, out=far)


def fit_svr(train: DataFrame, features: str, label: str, p: int, c: float = 1.0, epsilon: float = 0.1,
            gamma: float | None = None, landmarks: int = LANDMARKS, max_iter: int = 200, tol: float = 1e-7) -> KernelSVR:
    """RBF support-vector regression: |w|^2 / 2 + c sum max(0, |error| - epsilon), on at most ``landmarks`` landmarks.

    ``gamma`` defaults to 1 / (p Var(X)), the variance taken over every feature value of the training rows.
    """
    values = train.select(F.explode(features).alias("v")).agg(F.var_pop("v"), F.avg("v")).first()
    if gamma is None:
        gamma = 1.0 / (p * values[0]) if values[0] else 1.0
    center = values[1] or 0.0  # distances lose fewer digits near zero
    spread, middle = train.agg(F.stddev_pop(label), F.avg(label)).first()
    points = train.where(F.col(label).isNotNull()).select(F.col(features).alias("x")).distinct().orderBy(F.xxhash64("x"), "x").limit(landmarks).collect()
    points = np.array([r["x"] for r in points], float).reshape(-1, p) - center
    size, axes = np.linalg.eigh(radial_kernel(points, points, gamma))
    kept = size > 1e-12 * size.max(initial=0)
    basis = axes[:, kept] / np.sqrt(size[kept])
    m = basis.shape[1]

    blocks = Blocks(train, features, label)

    upper = np.triu_indices(m + 1)

    def ask(theta: np.ndarray, width: float, up: float = 1.0, down: float = 1.0, bends: bool = False) -> np.ndarray:
        """The loss smoothed over ``width``, its gradient, and the terms of the dual, whose positive and negative variables are scaled.

        With ``bends``, the upper half of the second derivatives follows.
        """
        # The basis goes with the parameters and with the gradient, so only rows where the loss bends meet a whole matrix.
        coef = basis @ theta[:m]

        def part(x, y):
            near = radial_kernel(x - center, points, gamma)
            error = y - near @ coef - theta[m]
            over = np.maximum(np.abs(error) - epsilon, 0)
            dual = c * np.sign(error) * np.minimum(over / width, 1)
            dual *= np.where(dual > 0, up, down)
            loss = c * np.where(over < width, over * over / (2 * width), over - width / 2).sum()
            second = []
            if bends:
                bent = near[(over > 0) & (over < width)]
                bent = np.column_stack([bent @ basis, np.ones(len(bent))])
                second = (c / width * (bent.T @ bent))[upper]
            return np.concatenate([[loss], -(dual @ near) @ basis, [-dual.sum(), c * over.sum(), dual @ y - epsilon * np.abs(dual).sum(),
                                                       dual[dual > 0].sum(), -dual[dual < 0].sum()], second])
        return blocks.sums(part)

    found = np.append(np.zeros(m), middle or 0.0)
    if not blocks.count:
        return KernelSVR(points + center, gamma, np.zeros(len(points)), 0.0, 0.0, 0.0)
    for width in (share * (spread or 1.0) for share in SMOOTHING):
        def smooth(theta):
            sums = ask(theta, width, bends=True)
            second = np.zeros((m + 1, m + 1))
            second[upper] = sums[m + 6:]
            second += np.triu(second, 1).T + np.diag(np.append(np.ones(m), 0))
            return sums[0] + theta[:m] @ theta[:m] / 2, sums[1:m + 2] + np.append(theta[:m], 0), second
        found = newton(smooth, found, max_iter=max_iter, tol=tol)[0]
    # The dual's variables must add up to zero.
    above, below = ask(found, width)[-2:]
    sums = ask(found, width, min(1.0, below / above) if above else 1.0, min(1.0, above / below) if below else 1.0)
    blocks.release()
    objective = sums[m + 2] + found[:m] @ found[:m] / 2
    gap = objective - (sums[m + 3] - sums[1:m + 1] @ sums[1:m + 1] / 2)
    return KernelSVR(points + center, gamma, basis @ found[:m], float(found[m]), float(objective), float(gap))


# ---------------------------------------------------------------- neural network

@dataclass
class ReluNetwork:
    mean: np.ndarray
    sd: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float

    def predict(self, rows: DataFrame, features: str, out: str = "prediction") -> DataFrame:
        """Score rows in parallel (NumPy per Arrow batch); adds ``out``."""
        mean, sd, w1, b1, w2, b2 = (self.mean.tolist(), self.sd.tolist(), self.w1.tolist(), self.b1.tolist(),
                                    self.w2.tolist(), self.b2)

        def run(batches):
            import numpy as np
            for pdf in batches:
                if pdf.empty:
                    pdf[out] = []
                    yield pdf
                    continue
                x = (np.vstack(pdf[features].to_numpy()).astype(float) - np.asarray(mean)) / np.asarray(sd)
                h = np.maximum(x @ np.asarray(w1) + np.asarray(b1), 0.0)
                pdf[out] = h @ np.asarray(w2) + b2
                yield pdf
        return _score(rows, run, out)


def network_loss(x: np.ndarray, y: np.ndarray, theta: np.ndarray, hidden: int) -> tuple[float, np.ndarray]:
    """Half the squared error of a network on standardised rows, and its gradient."""
    x = np.column_stack([x, np.ones(len(x))])
    # The weights of the first layer with its offsets as the last row.
    inner, w2 = theta[:-hidden - 1].reshape(-1, hidden), theta[-hidden - 1:-1]
    h = x @ inner
    active = (h > 0).astype(float)
    h *= active
    error = h @ w2 + theta[-1] - y
    # Both layers' gradients follow from the sums of error times input over the rows that activate a unit.
    back = (x * error[:, None]).T @ active
    return 0.5 * float(error @ error), np.concatenate([(back * w2).ravel(), (inner * back).sum(axis=0), [error.sum()]])


def fit_mlp(train: DataFrame, features: str, label: str, p: int, hidden: int = 100, alpha: float = 1e-4,
            max_iter: int = 500, seed: int = 42, tol: float = 1e-5, gtol: float = 1e-4,
            batch_share: float | None = None, rate: float = 1e-3, start: ReluNetwork | None = None) -> ReluNetwork:
    """One ReLU layer of ``hidden`` units; minimises (1/2n) sum err^2 + (alpha / 2n) |W|^2.

    Without ``batch_share``, L-BFGS takes at most ``max_iter`` steps over all rows.  With it, Adam takes steps of size
    ``rate`` over random batches of about that share of the rows, ``max_iter`` times as many as make up all rows.
    ``start`` is a network to go on from, for example the last one saved by an earlier run.
    """
    blocks = Blocks(train, features, label)
    n = max(1, blocks.count)
    if start is None:
        mean, sd = _standardiser(train, features, p)
        draw = np.random.default_rng(seed)
        b_in, b_out = np.sqrt(6.0 / (p + hidden)), np.sqrt(6.0 / (hidden + 1))
        first = np.concatenate([draw.uniform(-b_in, b_in, p * hidden + hidden), draw.uniform(-b_out, b_out, hidden + 1)])
    else:
        mean, sd, hidden = start.mean, start.sd, len(start.w2)
        first = np.concatenate([start.w1.ravel(), start.b1, start.w2, [start.b2]])
    weights = np.concatenate([np.ones(p * hidden), np.zeros(hidden), np.ones(hidden), [0.0]])

    def objective(theta: np.ndarray, batch: int = 0) -> tuple[float, np.ndarray]:
        def part(x, y):
            if batch:
                own = np.random.default_rng([seed, batch, zlib.crc32(y.tobytes())]).random(len(y)) < batch_share
                x, y = x[own], y[own]
            loss, gradient = network_loss((x - mean) / sd, y, theta, hidden)
            return np.concatenate([[len(y), loss], gradient])

        rows, loss, *gradient = blocks.sums(part)
        penalty = alpha * weights * theta
        return loss / max(rows, 1) + penalty @ theta / (2 * n), np.array(gradient) / max(rows, 1) + penalty / n

    if not blocks.count:
        theta = first
    elif batch_share is None:
        theta = lbfgs(objective, first, max_iter=max_iter, tol=tol, gtol=gtol)[0]
    else:
        theta = adam(lambda theta, step: objective(theta, step)[1], first, int(max_iter / batch_share), rate)
    blocks.release()
    return ReluNetwork(mean=mean, sd=sd, w1=theta[:p * hidden].reshape(p, hidden), b1=theta[p * hidden:-hidden - 1],
                       w2=theta[-hidden - 1:-1], b2=float(theta[-1]))
