"""Minimisers for models without a closed form: L-BFGS (Nocedal and Wright, 2006, algorithm 7.4) with a
backtracking line search, Newton's method for convex functions of few parameters, and Adam (Kingma and Ba, 2015) for
gradients of random batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def adam(gradient: Callable[[np.ndarray, int], np.ndarray], x0: np.ndarray, steps: int, rate: float = 1e-3) -> np.ndarray:
    """``steps`` steps from ``x0`` along ``gradient(x, step)``; the mean of the last tenth of the way is returned."""
    x, mean, square, tail, last = np.array(x0, dtype=float), 0.0, 0.0, 0.0, max(1, steps // 10)
    for step in range(1, steps + 1):
        g = gradient(x, step)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        x = x - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if step > steps - last:
            tail = tail + x / last
    return tail if steps else x


def lbfgs(fun: Callable[[np.ndarray], tuple[float, np.ndarray]], x0: np.ndarray, max_iter: int = 200,
          memory: int = 10, tol: float = 1e-7, gtol: float = 1e-6) -> tuple[np.ndarray, float, int]:
    """Minimise ``fun`` (value and gradient) from ``x0``; returns (x, value, iterations)."""
    x = np.asarray(x0, dtype=float)
    f, g = fun(x)
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    it = 0
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) <= gtol:
            break
        q = g.copy()
        alphas = []
        for s, y in zip(reversed(s_hist), reversed(y_hist)):
            rho = 1.0 / float(y @ s)
            a = rho * float(s @ q)
            alphas.append((a, rho, s, y))
            q -= a * y
        if y_hist:
            q *= float(s_hist[-1] @ y_hist[-1]) / float(y_hist[-1] @ y_hist[-1])
        else:
            q /= max(1.0, np.linalg.norm(g))
        for a, rho, s, y in reversed(alphas):
            b = rho * float(y @ q)
            q += (a - b) * s
        d = -q
        slope = float(g @ d)
        if slope >= 0:
            d, slope = -g, -float(g @ g)
            s_hist.clear()
            y_hist.clear()
        step, accepted = 1.0, False
        for _ in range(30):
            xn = x + step * d
            fn, gn = fun(xn)
            if np.isfinite(fn) and fn <= f + 1e-4 * step * slope:
                accepted = True
                break
            step *= 0.5
        if not accepted:
            break
        s, y = xn - x, gn - g
        if float(s @ y) > 1e-12:
            s_hist.append(s)
            y_hist.append(y)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        done = abs(f - fn) <= tol * max(1.0, abs(f), abs(fn))
        x, f, g = xn, fn, gn
        if done:
            break
    return x, f, it


def newton(fun: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], x0: np.ndarray, max_iter: int = 200,
           tol: float = 1e-7) -> tuple[np.ndarray, float, int]:
    """Minimise a convex ``fun`` (value, gradient and second derivatives) from ``x0``; returns (x, value, iterations).

    It ends when a step promises less than the share ``tol`` of the value.
    """
    x, it = np.asarray(x0, dtype=float), 0
    f, g, h = fun(x)
    for it in range(1, max_iter + 1):
        size, axes = np.linalg.eigh(h)
        d = -axes @ ((axes.T @ g) / np.maximum(size, 1e-12 * max(size[-1], 1e-300)))
        slope = float(g @ d)
        if -slope / 2 <= tol * max(1.0, abs(f)):
            break
        step = 1.0
        for _ in range(30):
            fn, gn, hn = fun(x + step * d)
            if np.isfinite(fn) and fn <= f + 1e-4 * step * slope:
                break
            # Back to where the slopes at both ends suggest the lowest point.
            rise = float(gn @ d)
            step *= min(0.5, max(0.05, slope / (slope - rise))) if rise > 0 else 0.5
        else:
            break
        x, f, g, h = x + step * d, fn, gn, hn
    return x, f, it
