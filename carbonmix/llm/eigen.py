"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

If the scatter matrix is L Lᵀ, rotating pairs of L's columns leaves that product unchanged. Once the columns are
orthogonal, their squared norms are the eigenvalues and their directions are the eigenvectors. Small eigenvalues keep
their relative accuracy even when the dimensions differ in scale by many orders of magnitude, which matters because
whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps

# A dimension is treated as linearly dependent on earlier pivots once its residual falls to this fraction of its scatter.
_RELATIVE_TOLERANCE = 512 * _EPSILON
_MAX_SWEEPS = 60


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors, one per row.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalize(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")
    signs = np.array([np.sign(max(column, key=abs)) for column in columns])
    return norms[order] ** 2, (columns * (signs / norms)[:, None])[order]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return the columns of a factor L with L Lᵀ = scatter, one per row, truncated to the numerical rank.

    Each step pivots on the dimension with the largest residual scatter. L is lower triangular in pivot order.
    """
    columns = np.zeros_like(scatter)
    residuals = scatter.diagonal().copy()
    is_pivot = np.zeros(len(scatter), bool)
    for rank in range(len(scatter)):
        is_candidate = ~is_pivot & (
            residuals > _RELATIVE_TOLERANCE * np.abs(scatter.diagonal())
        )
        if not is_candidate.any():
            return columns[:rank]
        pivot = np.argmax(residuals * is_candidate)
        columns[rank] = (
            ~is_pivot
            * (scatter[pivot] - columns[:rank, pivot] @ columns[:rank])
            / np.sqrt(residuals[pivot])
        )
        residuals -= columns[rank] ** 2
        is_pivot[pivot] = True
    return columns


def orthogonalize(columns: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to the vectors, one per row, until they are pairwise orthogonal to working precision."""
    columns, tolerance = columns.copy(), 2 * np.sqrt(columns.shape[1]) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, left, right, tolerance)
            for left, right in _iter_disjoint_pairs(len(columns))
        ):
            return columns
    raise ArithmeticError(f"The rotations did not settle in {_MAX_SWEEPS} sweeps")


def _iter_disjoint_pairs(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in batches of disjoint pairs that can be rotated together.

    The pairs in a batch have the same sum modulo `size`.
    """
    left = np.arange(size)
    for index_sum in range(size):
        right = (index_sum - left) % size
        yield left[left < right], right[left < right]


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each pair in place using the smaller of the two valid angles, and return the number rotated."""
    x, y = columns[left], columns[right]
    xx = np.vecdot(x, x)
    yy = np.vecdot(y, y)
    xy = np.vecdot(x, y)
    needs_rotation = np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy)
    cotangent = (yy - xx)[needs_rotation] / (2 * xy[needs_rotation])
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    cosine = 1 / np.hypot(1, tangent)
    x = x[needs_rotation]
    y = y[needs_rotation]
    columns[left[needs_rotation]], columns[right[needs_rotation]] = cosine * (
        x - tangent * y
    ), cosine * (y + tangent * x)
    return len(tangent)
