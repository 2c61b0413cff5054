"""Linear regression via the normal equations: Spark aggregates the cross products, leaving a small system to solve."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larderwatch.functions.literals import collection_literal

# Relative tolerance below which a determinant or residual is floating-point error and treated as zero.
NUMERICAL_TOLERANCE = 1e-12

# Weight of the outliers in the Hessian for each candidate step of the robust fit. Ranges from the Newton step, which
# converges once the outliers are known, to the reweighted least-squares (IRLS) step, which always reduces the loss.
_OUTLIER_CURVATURES = (1e-9, 1e-3, 0.03, 0.3, 1.0)
_MAX_ROBUST_STEPS = 200


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. With an intercept, ``gram`` and ``total_squares`` are mean-centred."""

    target: str
    predictors: Sequence[str]
    observations: int
    coefficients: np.ndarray
    intercept: float
    gram: np.ndarray
    total_squares: float

    @property
    def predicted(self) -> Column:
        """The fitted value for each row."""
        terms = [
            F.col(name) * coefficient
            for name, coefficient in zip(self.predictors, self.coefficients.tolist())
        ]
        return sum(terms, F.lit(self.intercept))

    @property
    def residual(self) -> Column:
        """The target minus the fitted value, or exactly zero if the difference is within numerical tolerance."""
        difference = F.col(self.target) - self.predicted
        return F.when(
            F.abs(difference) > NUMERICAL_TOLERANCE * F.abs(self.target), difference
        ).otherwise(0.0)


def _cast_to_double(names: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("double") for name in names]


def _weighted_gram_matrix(
    columns: Sequence[Column], weight: Column | float = 1.0
) -> Column:
    return F.array(
        *(F.array(*(F.sum(weight * a * b) for b in columns)) for a in columns)
    )


def fit_ordinary(
    df: DataFrame, target: str, predictors: Sequence[str], intercept: bool = False
) -> LinearFit | None:
    """Fit ordinary least squares in one pass. Return None if the terms are collinear or leave no degrees of freedom."""
    columns = _cast_to_double([*predictors, target])
    if intercept:
        products = F.array(
            *(
                F.array(*(F.covar_pop(a, b) * F.count("*") for b in columns))
                for a in columns
            )
        )
    else:
        products = _weighted_gram_matrix(columns)
    count, means, products = df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), products
    ).first()
    if count <= len(predictors) + intercept:
        return None

    means = np.array(means)
    products = np.array(products)
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    if (
        not np.isfinite(products).all()
        or (scale <= NUMERICAL_TOLERANCE * np.abs(means[:-1]) * np.sqrt(count)).any()
    ):
        return None
    scaled_gram = gram / np.outer(scale, scale)
    if np.linalg.det(scaled_gram) <= NUMERICAL_TOLERANCE:
        return None
    coefficients = np.linalg.solve(scaled_gram, moments / scale) / scale
    intercept_value = float(means[-1] - means[:-1] @ coefficients) if intercept else 0.0
    return LinearFit(
        target,
        predictors,
        count,
        coefficients,
        intercept_value,
        gram,
        float(products[-1, -1]),
    )


def fit_huber(df: DataFrame, initial_fit: LinearFit, threshold: float) -> LinearFit:
    """Minimise the total Huber loss of a model without intercept, evaluating several steps per pass over ``df``."""
    predictors = _cast_to_double(initial_fit.predictors)
    error = F.col(initial_fit.target) - sum(
        x * F.col("trial")[i] for i, x in enumerate(predictors)
    )
    abs_error = F.abs("error")
    is_outlier = abs_error > threshold
    aggregates = [
        F.sum(
            F.when(is_outlier, threshold * (abs_error - threshold / 2)).otherwise(
                abs_error * abs_error / 2
            )
        ).alias("loss"),
        F.array(
            *(
                F.sum(F.signum("error") * F.least(abs_error, F.lit(threshold)) * x)
                for x in predictors
            )
        ).alias("pull"),
        _weighted_gram_matrix(predictors, (~is_outlier).cast("double")).alias(
            "inliers"
        ),
        _weighted_gram_matrix(
            predictors, F.when(is_outlier, threshold / abs_error).otherwise(0.0)
        ).alias("outliers"),
    ]

    def select_best_trial(trials: Sequence[np.ndarray]) -> tuple[np.ndarray, Row]:
        trials_array = collection_literal(
            [trial.tolist() for trial in trials], "array<array<double>>"
        )
        trials_df = df.select(
            "*", F.posexplode(trials_array).alias("trial_no", "trial")
        ).withColumn("error", error)
        results = sorted(trials_df.groupBy("trial_no").agg(*aggregates).collect())
        min_loss = min(result.loss for result in results)
        best = next(
            result
            for result in results
            if result.loss <= min_loss * (1 + NUMERICAL_TOLERANCE)
        )
        return trials[best.trial_no], best

    coefficients, stats = select_best_trial([initial_fit.coefficients])
    for _ in range(_MAX_ROBUST_STEPS):
        inlier_gram, outlier_gram = np.array(stats.inliers), np.array(stats.outliers)
        steps = [
            np.linalg.solve(inlier_gram + curvature * outlier_gram, stats.pull)
            for curvature in _OUTLIER_CURVATURES
        ]
        convergence_scale = (
            coefficients @ initial_fit.gram @ coefficients
            + initial_fit.observations * threshold**2
        )
        if (
            steps[-1] @ initial_fit.gram @ steps[-1]
            <= NUMERICAL_TOLERANCE**2 * convergence_scale
        ):
            return replace(initial_fit, coefficients=coefficients)
        coefficients, stats = select_best_trial([coefficients + step for step in steps])
    raise ArithmeticError(f"the robust fit did not settle in {_MAX_ROBUST_STEPS} steps")


def normal_equation_sums(
    target: str, predictor_a: str, predictor_b: str
) -> dict[str, Column]:
    """Return the named aggregates for :func:`solve_normal_equations`. They are additive across groups."""
    y, a, b = _cast_to_double([target, predictor_a, predictor_b])
    products = {
        "aa": a * a,
        "ab": a * b,
        "bb": b * b,
        "ay": a * y,
        "by": b * y,
        "yy": y * y,
    }
    return {
        "n": F.count("*"),
        **{name: F.sum(product) for name, product in products.items()},
    }


def solve_normal_equations(sums: Column) -> tuple[Column, Column, Column]:
    """Return both coefficients and the uncentred R-squared of a two-predictor fit without intercept.

    ``sums`` is a struct of :func:`normal_equation_sums`. The results are column expressions, so any number of groups
    can be fitted at once. All are null for groups with fewer than three rows or collinear predictors.
    """
    aa, ab, bb, ay, by = (sums[name] for name in ("aa", "ab", "bb", "ay", "by"))
    determinant = aa * bb - ab * ab
    divisor = F.when(
        (sums["n"] >= 3) & (determinant > NUMERICAL_TOLERANCE * aa * bb), determinant
    )
    coef_a = (bb * ay - ab * by) / divisor
    coef_b = (aa * by - ab * ay) / divisor
    return coef_a, coef_b, F.try_divide(coef_a * ay + coef_b * by, sums["yy"])
