"""Least squares from sufficient statistics.

A linear model over billions of rows needs only ``X'X``, ``X'y``, ``y'y`` and ``n``:
sums that Spark computes in one aggregate with partial aggregation on every partition.
Only the small ``k x k`` system reaches the driver, where it is solved.
"""

from __future__ import annotations

import numpy as np


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Least-squares coefficients; a rank-deficient system gets the minimum-norm solution."""
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef


def r_squared(coef: np.ndarray, xtx: np.ndarray, xty: np.ndarray, yty: float,
              y_sum: float, n: int) -> float | None:
    """Coefficient of determination of a fit with an intercept, from the same sums."""
    if n == 0:
        return None
    sse = yty - 2 * coef @ xty + coef @ xtx @ coef
    sst = yty - y_sum * y_sum / n
    return None if sst <= 0 else float(1 - sse / sst)


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Label of each node's component in a small undirected graph (union-find)."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}
