"""Symmetric eigendecomposition, solved in single precision and refined to double using matrix products.

Implements Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition",
part I (2018) and part II, on clustered eigenvalues (2019).
"""

import numpy as np

_MAX_STEPS = 30


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the corresponding unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    matrix, tolerance = matrix / scale, 4 * len(matrix) * np.finfo(np.float64).eps
    vectors = single_precision_eigenvectors(matrix)
    for _ in range(_MAX_STEPS):
        vectors, values, error = refine_eigenpairs(matrix, vectors)
        if error <= tolerance:
            descending_order = np.argsort(-values, kind="stable")
            largest_entries = np.take_along_axis(
                vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
            )
            return (
                scale * values[descending_order],
                (vectors * np.sign(largest_entries))[:, descending_order],
            )
    raise ArithmeticError(
        f"the eigenvectors are still off by {error:.1e} after {_MAX_STEPS} steps"
    )


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute eigenvectors in float32, scaling the matrix first so significant entries don't overflow or underflow."""
    scaled = matrix / (np.abs(matrix).max() or 1.0)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)


def refine_eigenpairs(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one refinement step and return the refined vectors, their eigenvalues and the relative error before it.

    Each step roughly squares the error. The correction divides by the gaps between eigenvalues; where a gap
    is too small to resolve at the current error, it only orthogonalizes the vectors. Each such cluster is
    then solved separately, shifted by its mean so that single precision can separate its eigenvalues.
    """
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = _project_matrix(matrix, vectors)
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    norm = np.abs(values).max() or 1.0
    error = np.linalg.norm(projected - np.diag(values)) / norm + np.linalg.norm(
        gram_residual
    )

    ascending_order = np.argsort(values)
    clusters = np.split(
        ascending_order,
        np.flatnonzero(
            np.diff(values[ascending_order]) > _min_resolvable_gap(error) * norm
        )
        + 1,
    )
    gaps = values - values[:, None]
    for cluster in clusters:
        gaps[np.ix_(cluster, cluster)] = 0
    correction = np.divide(
        projected + values * gram_residual, gaps, out=gram_residual / 2, where=gaps != 0
    )
    vectors = vectors + vectors @ correction

    for cluster in (cluster for cluster in clusters if len(cluster) > 1):
        shifted = matrix - values[cluster].mean() * np.eye(len(matrix))
        rotation = single_precision_eigenvectors(
            _project_matrix(shifted, vectors[:, cluster])
        )
        vectors[:, cluster] = vectors[:, cluster] @ _orthogonalize(rotation)
    return vectors, values, error


def _min_resolvable_gap(error: float) -> float:
    """Return the smallest relative eigenvalue gap that can be resolved at the given error.

    For a gap g, the correction is error / g and leaves a residual of its square, which must be well below the error.
    """
    return 4 * np.sqrt(error)


def _project_matrix(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    product = vectors.T @ (matrix @ vectors)
    return (product + product.T) / 2


def _orthogonalize(rotation: np.ndarray) -> np.ndarray:
    """Orthogonalize a single-precision rotation to double precision, so applying it preserves earlier refinement."""
    for _ in range(2):
        rotation = (
            rotation + rotation @ (np.eye(len(rotation)) - rotation.T @ rotation) / 2
        )
    return rotation
