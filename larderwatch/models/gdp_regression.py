"""Regressions of GDP on alert counts and youth smoking, using the three-way indicator mart."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderwatch.execution import materialize, create_small_dataframe
from larderwatch.functions.distributions import (
    f_test_p_value,
    omnibus_statistic,
    t_critical,
    t_two_sided_p_value,
)
from larderwatch.operators.least_squares import (
    LinearFit,
    fit_huber,
    fit_ordinary,
    normal_equation_sums,
    solve_normal_equations,
)
from larderwatch.operators.quantiles import exact_quantiles
from larderwatch.reports.indicators import (
    UNREADABLE_GDP,
    IndicatorTables,
    alerts_smoking_gdp,
    unreadable_gdp,
)
from larderwatch.schemas import BIGINT, DOUBLE, TEXT, schema
from larderwatch.sources.store import Overwrite, Store

TARGET = "gdp_value"
PREDICTORS = ("num_instances", "perc_smoke")

# The median absolute deviation of the standard normal distribution, and Huber's tuning constant for 95% efficiency.
NORMAL_MEDIAN_DEVIATION = 0.6745
HUBER_TUNING = 1.345

COEFFICIENT_SCHEMA = schema(
    term=TEXT,
    **dict.fromkeys(
        ("coefficient", "std_error", "t_value", "p_value", "ci_low", "ci_high"), DOUBLE
    ),
    observations=BIGINT,
    r_squared=DOUBLE,
)
P_VALUES = ("f_p_value", "jarque_bera_p_value", "omnibus_p_value")
STATISTICS_SCHEMA = schema(
    observations=BIGINT,
    **dict.fromkeys(
        ("r_squared", "adj_r_squared", "f_statistic", "log_likelihood", "aic", "bic"),
        DOUBLE,
    ),
    **dict.fromkeys(
        (
            "skewness",
            "kurtosis",
            "jarque_bera",
            "omnibus",
            "durbin_watson",
            "condition_number",
        ),
        DOUBLE,
    ),
    **dict.fromkeys(P_VALUES, DOUBLE),
)


@dataclass(frozen=True)
class RegressionSummary:
    """The coefficient table and a single row of fit statistics. Both are empty if the model cannot be fitted."""

    coefficients: DataFrame
    statistics: DataFrame


def observations(tables: IndicatorTables, by_year: bool = False) -> DataFrame:
    """Return the rows of the three-way mart that have both a GDP value and a tobacco estimate."""
    return alerts_smoking_gdp(tables, by_year).dropna(subset=[TARGET, *PREDICTORS])


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def _compute_residual_statistics(
    df: DataFrame, fit: LinearFit
) -> dict[str, float | None]:
    """Compute residual sum of squares, skewness, kurtosis and Durbin-Watson numerator (ordered by country and GDP)."""
    residuals = df.select("country", TARGET, fit.residual.alias("residual"))
    residual_diff = F.col("residual") - F.lag("residual").over(
        Window.partitionBy("country").orderBy(TARGET)
    )
    # Take successive differences within each country, then across the boundaries between adjacent countries.
    country_diffs = (
        residuals.withColumn("step", residual_diff)
        .groupBy("country")
        .agg(
            F.sum(F.col("step") ** 2).alias("within"),
            F.min_by("residual", TARGET).alias("first"),
            F.max_by("residual", TARGET).alias("last"),
        )
        .withColumn(
            "between",
            (F.col("first") - F.lag("last").over(Window.orderBy("country"))) ** 2,
        )
    )
    sum_squared_diffs = country_diffs.agg(
        F.sum(F.zeroifnull("within") + F.zeroifnull("between"))
    ).scalar()
    moments = residuals.agg(
        F.sum(F.col("residual") ** 2).alias("squares"),
        F.skewness("residual").alias("skewness"),
        (F.kurtosis("residual") + 3).alias("kurtosis"),
    )
    return moments.withColumn("squared_steps", sum_squared_diffs).first().asDict()


def _compute_fit_statistics(
    fit: LinearFit,
    squares: float,
    skewness: float | None,
    kurtosis: float | None,
    squared_steps: float,
) -> dict[str, float | None]:
    """Compute the statistics of a fit without an intercept. Undefined statistics are omitted or None."""
    n = fit.observations
    num_terms = len(fit.predictors)
    stats = {
        "observations": n,
        "skewness": skewness,
        "kurtosis": kurtosis,
        "durbin_watson": _safe_divide(squared_steps, squares),
        "condition_number": math.sqrt(np.linalg.cond(fit.gram)),
    }
    if fit.total_squares:
        unexplained = squares / fit.total_squares
        stats |= {
            "r_squared": 1 - unexplained,
            "adj_r_squared": 1 - unexplained * n / (n - num_terms),
        }
    if squares:
        f_statistic = (
            max(fit.total_squares - squares, 0)
            / num_terms
            / (squares / (n - num_terms))
        )
        log_likelihood = -n / 2 * (math.log(2 * math.pi * squares / n) + 1)
        stats |= {
            "f_statistic": f_statistic,
            "f_p_value": f_test_p_value(f_statistic, num_terms, n - num_terms),
            "log_likelihood": log_likelihood,
            "aic": 2 * num_terms - 2 * log_likelihood,
            "bic": num_terms * math.log(n) - 2 * log_likelihood,
        }
    if skewness is not None:
        jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
        for name, value in (
            ("jarque_bera", jarque_bera),
            ("omnibus", omnibus_statistic(n, skewness, kurtosis)),
        ):
            if value is not None:
                # Both statistics follow a chi-squared distribution with two degrees of freedom.
                stats |= {name: value, f"{name}_p_value": math.exp(-value / 2)}
    return stats


def _build_coefficient_rows(fit: LinearFit, residual_sum_squares: float) -> list[dict]:
    dof = fit.observations - len(fit.predictors)
    std_errors = np.sqrt(np.diag(np.linalg.inv(fit.gram)) * residual_sum_squares / dof)
    critical_value = t_critical(dof)
    return [
        {
            "term": term,
            "coefficient": coefficient,
            "std_error": std_error,
            "t_value": _safe_divide(coefficient, std_error),
            "p_value": (
                t_two_sided_p_value(coefficient / std_error, dof) if std_error else None
            ),
            "ci_low": coefficient - critical_value * std_error,
            "ci_high": coefficient + critical_value * std_error,
            "observations": fit.observations,
            "r_squared": _safe_divide(
                fit.total_squares - residual_sum_squares, fit.total_squares
            ),
        }
        for term, coefficient, std_error in zip(
            fit.predictors, fit.coefficients.tolist(), std_errors.tolist()
        )
    ]


def summarize(tables: IndicatorTables) -> RegressionSummary:
    """Fit OLS without an intercept and return classical standard errors, 95% CIs, fit statistics and residual tests."""
    df = materialize(observations(tables), "observations")
    coefficients, statistics = [], []
    if fit := fit_ordinary(df, TARGET, PREDICTORS):
        residual_stats = _compute_residual_statistics(df, fit)
        coefficients = _build_coefficient_rows(fit, residual_stats["squares"])
        statistics = [_compute_fit_statistics(fit, **residual_stats)]
    spark = df.sparkSession
    return RegressionSummary(
        create_small_dataframe(spark, coefficients, COEFFICIENT_SCHEMA),
        create_small_dataframe(spark, statistics, STATISTICS_SCHEMA),
    )


def write_report(tables: IndicatorTables, output: Store) -> RegressionSummary:
    """Write ``regression_coefficients``, ``regression_statistics`` and the unparseable GDP rows in one commit."""
    summary = summarize(tables)
    output.snapshot().write(
        Overwrite("regression_coefficients", summary.coefficients),
        Overwrite("regression_statistics", summary.statistics),
        Overwrite(UNREADABLE_GDP, unreadable_gdp(tables.gdp)),
    ).commit("regression report")
    return summary


def score_with_intercept(tables: IndicatorTables) -> DataFrame:
    """Fit OLS with an intercept and return each row's fitted value and residual with the coefficients and R-squared."""
    df = materialize(observations(tables), "observations")
    names = (
        "predicted",
        "residual",
        "intercept",
        "coef_instances",
        "coef_smoke",
        "r_squared",
    )
    if fit := fit_ordinary(df, TARGET, PREDICTORS, intercept=True):
        explained_sum_squares = float(fit.coefficients @ fit.gram @ fit.coefficients)
        stats = (
            fit.intercept,
            *fit.coefficients.tolist(),
            _safe_divide(explained_sum_squares, fit.total_squares),
        )
        values = [fit.predicted, fit.residual, *map(F.lit, stats)]
    else:
        df, values = df.filter(F.lit(False)), [F.lit(None)] * len(names)
    return df.select(
        "country",
        TARGET,
        *(value.cast("double").alias(name) for name, value in zip(names, values)),
    )


def _sums_struct() -> Column:
    return F.struct(
        *(
            total.alias(name)
            for name, total in normal_equation_sums(TARGET, *PREDICTORS).items()
        )
    )


def fit_by_year(tables: IndicatorTables) -> DataFrame:
    """Fit a separate model without an intercept for each year, in a single aggregation."""
    yearly_sums = (
        observations(tables, by_year=True)
        .groupBy("alert_year")
        .agg(_sums_struct().alias("sums"))
    )
    fits = yearly_sums.select(
        "alert_year", "sums.n", *solve_normal_equations(F.col("sums"))
    )
    return fits.toDF(
        "alert_year", "observations", "coef_instances", "coef_smoke", "r_squared"
    )


def leave_one_country_out(tables: IndicatorTables) -> DataFrame:
    """Cross-validate by holding out each country, and return the coefficients and prediction errors per fold.

    Each fold's training sums add up the countries before and after the held-out one. Subtracting that country
    from the grand total instead could cause catastrophic cancellation for a very large economy.
    """
    df = materialize(observations(tables), "observations")
    preceding_window = Window.orderBy("country").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = Window.orderBy(F.desc("country")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    country_sums = (
        df.groupBy("country")
        .agg(_sums_struct().alias("sums"))
        .select("country", "sums.*")
    )
    training_sums = [
        (
            F.zeroifnull(F.sum(name).over(preceding_window))
            + F.zeroifnull(F.sum(name).over(following_window))
        ).alias(name)
        for name in country_sums.columns[1:]
    ]
    coef_instances, coef_smoke, _ = solve_normal_equations(F.col("others"))
    fits = country_sums.select(
        "country", F.struct(*training_sums).alias("others")
    ).select(
        "country",
        coef_instances.alias("coef_instances"),
        coef_smoke.alias("coef_smoke"),
    )
    error = (
        F.col(TARGET)
        - F.col("coef_instances") * F.col("num_instances")
        - F.col("coef_smoke") * F.col("perc_smoke")
    )
    return (
        df.join(fits, "country")
        .groupBy("country")
        .agg(
            F.count("*").alias("observations"),
            F.max("coef_instances").alias("coef_instances"),
            F.max("coef_smoke").alias("coef_smoke"),
            F.avg(error).alias("mean_error"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def fit_robust_regression(tables: IndicatorTables) -> DataFrame:
    """Return Huber and OLS coefficients, using a fixed Huber threshold derived from the OLS residuals."""
    df = materialize(observations(tables), "observations")
    out_schema = schema(
        term=TEXT,
        coefficient=DOUBLE,
        plain_coefficient=DOUBLE,
        threshold=DOUBLE,
        observations=BIGINT,
    )
    records = []
    if ols_fit := fit_ordinary(df, TARGET, PREDICTORS):
        abs_residuals = df.select(F.abs(ols_fit.residual).alias("size"))
        median = (
            exact_quantiles(abs_residuals, [], "size", {"median": 0.5}).first().median
        )
        if threshold := HUBER_TUNING * median / NORMAL_MEDIAN_DEVIATION:
            huber_fit = fit_huber(df, ols_fit, threshold)
            records = [
                dict(
                    zip(
                        out_schema.fieldNames(),
                        (*term, threshold, ols_fit.observations),
                    )
                )
                for term in zip(
                    PREDICTORS,
                    huber_fit.coefficients.tolist(),
                    ols_fit.coefficients.tolist(),
                )
            ]
    return create_small_dataframe(df.sparkSession, records, out_schema)
