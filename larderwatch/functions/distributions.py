"""Scalar tail probabilities and test statistics for regression summaries."""

from __future__ import annotations

import math


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """Compute the regularized incomplete beta function by evaluating its continued fraction backward (DLMF 8.17.22)."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, 1 - x)
    fraction = 1.0
    for m in range(100 + 10 * math.isqrt(math.ceil(a + b)), -1, -1):
        fraction = (
            1 - x * (a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + x * m * (b - m) / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)


def f_test_p_value(statistic: float, model_dof: int, residual_dof: int) -> float:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    x = residual_dof / (residual_dof + model_dof * statistic)
    return _incomplete_beta(residual_dof / 2, model_dof / 2, x)


def t_two_sided_p_value(statistic: float, dof: int) -> float:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom."""
    return f_test_p_value(statistic * statistic, 1, dof)


def t_critical(dof: int, confidence: float = 0.95) -> float:
    """Find the two-sided critical t value for a confidence level by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if t_two_sided_p_value(mid, dof) > 1 - confidence
            else (low, mid)
        )
    return high


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float | None:
    """Compute the K-squared normality test statistic (D'Agostino, Belanger and D'Agostino, 1990). Requires n >= 8."""
    if n < 8:
        return None
    scaled_skew = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    z_skew = math.asinh(scaled_skew * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    scaled_kurtosis = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    divisor = 1 + scaled_kurtosis * math.sqrt(2 / (shape - 4))
    if divisor == 0:
        return None
    z_kurtosis = (
        1 - 2 / (9 * shape) - math.cbrt((1 - 2 / shape) / divisor)
    ) / math.sqrt(2 / (9 * shape))
    return z_skew**2 + z_kurtosis**2
