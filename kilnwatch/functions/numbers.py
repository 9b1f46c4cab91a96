"""Arithmetic on temperatures, which are decimal values stored as doubles.

Stored temperatures have at most two decimal places, so they are summed as integer hundredths. Doubles add
integers exactly up to 2**53 and never raise overflow errors, which makes these sums independent of row
order and several times cheaper than Spark's high-precision decimals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9
"""Absolute tolerance for comparing temperatures, spreads and scores."""

_EXACT_DECIMAL = "decimal(38,18)"
_EXACT_LIMIT = 1e9
_DECIMAL_LIMIT = 1e19

LARGE_VALUE_THRESHOLD = 1e5
"""Below this magnitude, doubles are accurate to about 1e-9. Larger values use decimal arithmetic."""


def is_finite(col_name: str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def to_hundredths(col_name: str) -> Column:
    """Scale a column of two-decimal values to integer hundredths."""
    return F.rint(F.col(col_name) * 100)


def exact_mean(col_name: str) -> Column:
    """Aggregate two-decimal values into an unrounded mean that is independent of row order."""
    return F.avg(to_hundredths(col_name)) / 100


def rounded_mean(total_hundredths: Column, count: Column) -> Column:
    """Compute the mean from a sum of :func:`to_hundredths` values, rounded half away from zero to two decimals."""
    shifted_mean = F.abs(total_hundredths) / count + 0.5
    return F.signum(total_hundredths) * (shifted_mean - shifted_mean % 1) / 100 + 0.0


def sample_std(
    count: Column, total_hundredths: Column, total_squares: Column
) -> Column:
    """Compute the sample standard deviation from sums of hundredths and their squares; null for a single value.

    The sums are first centred on the integer nearest the mean, so the large terms cancel exactly.
    """
    shift = F.rint(total_hundredths / count)
    residual = total_hundredths - shift * count
    sum_sq_deviations = (
        total_squares
        - shift * (total_hundredths + residual)
        - residual * residual / count
    )
    return (
        F.sqrt(F.try_divide(F.greatest(sum_sq_deviations, F.lit(0.0)), count - 1)) / 100
    )


def decimal_sums(value: Column) -> list[Column]:
    """Build the ``total`` and ``oversized`` aggregates for values of any decimal scale, such as raw topic readings.

    ``total`` is an exact decimal. Values large enough to overflow it are summed in ``oversized``, a double,
    so that one extreme value cannot fail a stream. Both can be re-aggregated across batches.
    """
    fits_decimal = F.abs(value) < _EXACT_LIMIT
    return [
        F.sum(F.when(fits_decimal, value).cast(_EXACT_DECIMAL)).alias("total"),
        F.sum(F.when(~fits_decimal, value)).alias("oversized"),
    ]


def rounded_decimal_mean(total: Column, oversized: Column, count: Column) -> Column:
    """Compute the mean from :func:`decimal_sums`, rounded half away from zero to two decimals; null if empty."""
    approx_mean = F.try_divide(
        F.coalesce(total.cast("double"), F.lit(0.0)) + oversized, count
    )
    return F.coalesce(
        F.round(approx_mean, 2), F.round(F.try_divide(total, count), 2).cast("double")
    )


def precise_difference(left: Column, right: Column) -> Column:
    """Compute ``left - right``, using decimals when both are large to avoid catastrophic cancellation."""
    decimal_diff = (_as_decimal(left) - _as_decimal(right)).cast("double")
    return F.when(_is_large(left) & _is_large(right), decimal_diff).otherwise(
        left - right
    )


def wrap_large_value(value: Column, wrap_point: float) -> Column:
    """Reduce a large value modulo four times :data:`LARGE_VALUE_THRESHOLD`; return null for other values.

    Decimal places are preserved. ``wrap_point`` is the fraction of the modulus at which the result wraps to zero.
    Differences between nearby values are preserved unless they straddle that point.
    """
    modulus = int(4 * LARGE_VALUE_THRESHOLD)
    return F.when(
        _is_large(value),
        F.pmod(_as_decimal(value) - int(wrap_point * modulus), F.lit(modulus)).cast(
            "double"
        ),
    )


def float_error_bound(*values: Column) -> Column:
    """Bound the floating-point error of calculations that use the :func:`precise_difference` of these values."""
    return (
        F.least(F.greatest(*map(F.abs, values)), F.lit(2 * LARGE_VALUE_THRESHOLD))
        * 2e-14
    )


def round_half_away(value: Column, digits: int, tolerance: Column) -> Column:
    """Round half away from zero, treating values within ``tolerance`` of a halfway point as ties."""
    rounded = (
        F.rint((value + F.signum(value) * tolerance) * 10**digits) / 10**digits + 0.0
    )
    return F.when(F.abs(value) < 2**53 / 10**digits, rounded).otherwise(value)


def rounded_midpoint(left: Column, right: Column, digits: int) -> Column:
    """Return the mean of two values, rounded half away from zero."""
    decimal_mean = F.round((_as_decimal(left) + _as_decimal(right)) / 2, digits).cast(
        "double"
    )
    float_mean = round_half_away(
        left / 2 + right / 2, digits, float_error_bound(left, right)
    )
    return F.when(
        _is_large(F.greatest(F.abs(left), F.abs(right))), decimal_mean
    ).otherwise(float_mean)


def _is_large(value: Column) -> Column:
    return (F.abs(value) >= LARGE_VALUE_THRESHOLD) & (F.abs(value) < _DECIMAL_LIMIT)


def _as_decimal(value: Column) -> Column:
    return value.try_cast("decimal(31,12)")
