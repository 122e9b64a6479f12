"""SQL expressions for numeric checks and statistics on sensor values."""

from __future__ import annotations

# Differences below this are treated as floating-point error.
TOLERANCE = 1e-9

# A value above this multiple of its threshold is critical.
CRITICAL_FACTOR = 1.5


def is_finite(value: str) -> str:
    """Build a predicate that filters out null, NaN and infinities and can be pushed down to Parquet scans."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite(value: str) -> str:
    """Replace non-finite values with null so that aggregates skip them."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def exceeds(value: str, threshold: str) -> str:
    """Check whether ``value > threshold``. Return false for nulls and for NaN, which Spark orders above all numbers."""
    return f"coalesce({value} > {threshold} AND NOT isnan({value}), false)"


def severity(value: str, threshold: str, critical_threshold: str = "NULL") -> str:
    """Return CRITICAL or WARNING for a value above its threshold, otherwise null."""
    critical_expr = f"coalesce({critical_threshold}, {threshold} * {CRITICAL_FACTOR}D)"
    return f"IF({exceeds(value, threshold)}, IF({value} > {critical_expr}, 'CRITICAL', 'WARNING'), NULL)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return f"try_divide(100D * {part}, {total})"


def f1_score(
    true_positives: str, predicted_positives: str, actual_positives: str
) -> str:
    """Return the harmonic mean of precision and recall, or null if there are neither predicted nor actual positives."""
    return (
        f"try_divide(2D * {true_positives}, {predicted_positives} + {actual_positives})"
    )


def bin_range(min_value: str, max_value: str) -> tuple[str, str]:
    """Return the lower and upper histogram bounds, padded by 0.5 on both sides for a constant series."""
    margin = f"IF({min_value} = {max_value}, 0.5D, 0D)"
    return f"({min_value} - {margin})", f"({max_value} + {margin})"


def bin_index(value: str, low: str, high: str, num_bins: int) -> str:
    """Return the equal-width bin index of ``value``. Bins are left-inclusive, and the last also includes ``high``."""
    position = f"try_divide({num_bins} * ({value} - {low}), {high} - {low})"
    return f"CAST(least(floor({position} + {TOLERANCE}), {num_bins - 1}) AS INT)"


def bounded_correlation(covariance: str, stddev_product: str) -> str:
    """Return the correlation, clamped to [-1, 1] to guard against rounding error, or null if it is not finite."""
    ratio = finite(f"try_divide({covariance}, {stddev_product})")
    return f"IF({ratio} IS NULL, NULL, greatest(-1D, least(1D, {ratio})))"
