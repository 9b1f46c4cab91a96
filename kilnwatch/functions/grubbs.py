"""Critical values for Grubbs' test, computed in NumPy because Spark SQL has no Student-t quantile function.

With ``t = sqrt(v) * sinh(z)``, the t density with ``v`` degrees of freedom becomes ``cosh(z) ** -v`` up to a
constant, and the critical value for ``m = v + 2`` points becomes ``(m - 1) / sqrt(m) * tanh(z)``. That density
is smooth and log-concave, so fixed-order quadrature gives its tail probability and Newton's method inverts it from
any initial guess.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)
_NEWTON_STEPS = 6
_NEGLIGIBLE_LOG_DENSITY = 36.0


def critical_values(sample_sizes: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the two-sided Grubbs critical value for each sample size, which must be at least three."""
    sizes, inverse_indices = np.unique(
        np.asarray(sample_sizes, dtype=float), return_inverse=True
    )
    dof = sizes - 2
    target_log_tail = np.log(alpha / sizes * _mills_ratio(np.zeros_like(sizes), dof))
    z = _inverse_log_cosh(np.log(sizes / alpha) / dof)
    for _ in range(_NEWTON_STEPS):
        ratio = _mills_ratio(z, dof)
        z += (np.log(ratio) - dof * _log_cosh(z) - target_log_tail) * ratio
    return ((sizes - 1) / np.sqrt(sizes) * np.tanh(z))[inverse_indices]


def critical_value(sample_size: Column | str, alpha: float) -> Column:
    """Apply :func:`critical_values` to a column of sample sizes using an Arrow UDF."""

    def compute(sample_sizes):
        return pa.array(
            critical_values(sample_sizes.to_numpy(zero_copy_only=False), alpha)
        )

    return F.arrow_udf(compute, "double")(sample_size)


def _mills_ratio(z: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the upper tail probability at ``z`` divided by the density at ``z``."""
    log_cosh_z = _log_cosh(z)
    half_width = (_inverse_log_cosh(log_cosh_z + _NEGLIGIBLE_LOG_DENSITY / dof) - z) / 2
    nodes = z + np.outer(_NODES + 1, half_width)
    return _WEIGHTS @ np.exp(dof * (log_cosh_z - _log_cosh(nodes))) * half_width


def _log_cosh(z: np.ndarray) -> np.ndarray:
    return np.log1p(np.sinh(z) ** 2) / 2


def _inverse_log_cosh(log_cosh_z: np.ndarray) -> np.ndarray:
    return np.arcsinh(np.sqrt(np.expm1(2 * log_cosh_z)))
