"""Eigenvectors of a symmetric matrix: solved in single precision, refined in double.

Each refinement (Ogita and Aishima, 2018) needs matrix products only and squares
the error.  It divides by differences of eigenvalues, so close ones are treated as
a cluster: their common subspace is refined, and a small eigenproblem inside it,
with the cluster's mean taken off, then tells its vectors apart.
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 20
#: Eigenvalues closer than this share of the largest one are always a cluster, as rounding would be divided by their difference.
CLOSEST = 1e-6


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One refinement: new vectors, their eigenvalues, which neighbours count as clustered, and the largest change."""
    slack = np.eye(len(matrix)) - vectors.T @ vectors
    inner = vectors.T @ (matrix @ vectors)
    values = np.diag(inner) / (1 - np.diag(slack))
    error = inner - np.diag(values)
    largest = np.abs(values).max()
    width = max(2 * (np.linalg.norm(error) + largest * np.linalg.norm(slack)), CLOSEST * largest)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > width
    change = np.where(apart, (inner + values[None, :] * slack) / np.where(apart, gaps, 1), slack / 2)
    return vectors + vectors @ change, values, ~np.diag(apart, 1), float(np.abs(change).max())


def _split_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, clustered: np.ndarray) -> np.ndarray:
    """Solve each cluster's own small eigenproblem and turn its vectors accordingly."""
    vectors = vectors.copy()
    for run in np.split(np.arange(len(values)), np.flatnonzero(~clustered) + 1):
        if len(run) > 1:
            basis, _ = np.linalg.qr(vectors[:, run])
            shifted = basis.T @ (matrix @ basis - values[run].mean() * basis)
            vectors[:, run] = basis @ np.linalg.eigh((shifted + shifted.T) / 2)[1]
    return vectors


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and the unit eigenvectors as columns, to double precision."""
    size = np.abs(matrix).max(initial=0)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    for _ in range(MAX_STEPS):
        refined, values, clustered, change = _refined(scaled, vectors)
        vectors = _split_clusters(scaled, refined, values, clustered)
        if change < 1e-13:
            break
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors) / (vectors**2).sum(axis=0)
    order = np.argsort(-values)
    return values[order] * size, vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
