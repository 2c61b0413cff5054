"""Predict whether an alert is serious using a weight-of-evidence scorecard trained on alerts with a risk decision.

Each feature value's weight is the log odds of 'serious' among its training alerts minus the overall log odds.
An alert's score is the sum of the mean weight of each feature. Training is one aggregation and scoring is one
join, so the model is just a table, regardless of the number of substances.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from larderwatch.models.splits import TEST_FROM, split_name
from larderwatch.operators.joins import skew_safe_join
from larderwatch.sources.store import Overwrite, Snapshot, Store

MODEL_TABLE = "risk_model"
SCORE_TABLE = "risk_scores"
QUALITY_TABLE = "risk_model_quality"

NOTIFICATION_FEATURES = ("notification_category", "product_category")
HAZARD_FEATURES = ("substance", "hazard_category")
# Intercept feature, present on every alert. Its weight is the overall log odds.
BASELINE = "baseline"
# Smoothing pseudo-count that shrinks each feature value's rate towards the overall rate.
PRIOR_ALERTS = 10
# Number of equal-width buckets used to rank scores in parallel. Does not affect the result.
SCORE_STEPS = 10_000


def _extract_features(notifications: DataFrame, hazards: DataFrame) -> DataFrame:
    """Return each alert's distinct ``(reference, feature, value)`` rows, with nulls replaced by empty strings."""
    with_baseline = notifications.withColumn(BASELINE, F.lit(""))
    notification_features = with_baseline.unpivot(
        "reference", [BASELINE, *NOTIFICATION_FEATURES], "feature", "value"
    )
    hazard_features = hazards.unpivot(
        "reference", list(HAZARD_FEATURES), "feature", "value"
    )
    return notification_features.fillna("").union(hazard_features.fillna("").distinct())


def _build_labels(notifications: DataFrame, test_from: date) -> DataFrame:
    decision = F.col("risk_decision")
    is_serious = F.when(decision.isin("serious", "not serious"), decision == "serious")
    split = split_name(is_serious, test_from)
    return notifications.select(
        "reference", is_serious.alias("is_serious"), split.alias("split_name")
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def train(
    notifications: DataFrame, hazards: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Learn a ``weight`` for each ``feature`` and ``value`` from labelled alerts dated before ``test_from``."""
    train_df = _build_labels(notifications, test_from).filter(
        F.col("split_name") == "train"
    )
    base_rate = train_df.agg(
        (F.count_if("is_serious") + 1) / (F.count("*") + 2)
    ).first()[0]
    smoothed_rate = (F.count_if("is_serious") + PRIOR_ALERTS * base_rate) / (
        F.count("*") + PRIOR_ALERTS
    )
    base_log_odds = _log_odds(F.lit(base_rate))
    weight = F.when(F.col("feature") == BASELINE, base_log_odds).otherwise(
        _log_odds(smoothed_rate) - base_log_odds
    )
    # Decimal sums are order-independent, which keeps scores deterministic across reruns.
    return (
        _extract_features(notifications, hazards)
        .join(train_df, "reference")
        .groupBy("feature", "value")
        .agg(weight.cast("decimal(8, 6)").alias("weight"))
    )


def score(model: DataFrame, notifications: DataFrame, hazards: DataFrame) -> DataFrame:
    """Return ``p_serious`` and the ``predicted`` decision for each notification. Unseen feature values are ignored."""
    mean_weights = [
        F.zeroifnull(
            F.avg(F.when(F.col("feature") == feature, F.col("weight"))).cast("double")
        )
        for feature in (BASELINE, *NOTIFICATION_FEATURES, *HAZARD_FEATURES)
    ]
    probability = 1 / (1 + F.exp(-sum(mean_weights)))
    predicted = F.when(F.col("p_serious") >= 0.5, "serious").otherwise("not serious")
    return (
        skew_safe_join(
            _extract_features(notifications, hazards),
            model,
            on=["feature", "value"],
            how="left",
        )
        .groupBy("reference")
        .agg(
            probability.alias("p_serious"),
            F.bool_or(F.col("feature") == BASELINE).alias("has_notification"),
        )
        .filter("has_notification")
        .select("reference", "p_serious", predicted.alias("predicted"))
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return a single row with the row count, ``accuracy`` and exact ROC AUC of the test split."""
    is_serious = F.col("is_serious")
    positives = F.col("serious")
    negatives = F.col("other")

    def concordant_pairs(window: WindowSpec) -> Column:
        """Count the pairs formed by this row's positives and the negatives in lower-scoring rows."""
        return positives * (F.sum(negatives).over(window) - negatives)

    buckets = (
        scores.filter(F.col("split_name") == "test")
        .groupBy(F.floor(F.col("p_serious") * SCORE_STEPS).alias("step"), "p_serious")
        .agg(
            F.count_if(is_serious).cast("double").alias("serious"),
            F.count_if(~is_serious).cast("double").alias("other"),
            F.count_if(is_serious == (F.col("predicted") == "serious")).alias("right"),
        )
        .withColumn(
            "wins",
            concordant_pairs(Window.partitionBy("step").orderBy("p_serious"))
            + positives * negatives / 2,
        )
        .groupBy("step")
        .agg(
            *(F.sum(name).alias(name) for name in ("serious", "other", "right", "wins"))
        )
        .withColumn("wins", F.col("wins") + concordant_pairs(Window.orderBy("step")))
    )
    return buckets.agg(
        F.zeroifnull(F.sum(positives + negatives)).cast("bigint").alias("test_rows"),
        F.try_divide(F.sum("right"), F.sum(positives + negatives)).alias("accuracy"),
        F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )


def train_and_score(
    notifications: DataFrame,
    hazards: DataFrame,
    output: Store,
    test_from: date = TEST_FROM,
) -> Snapshot:
    """Train the model and write its weights, per-alert scores and test metrics in one commit."""
    trained = output.snapshot().write(
        Overwrite(MODEL_TABLE, train(notifications, hazards, test_from))
    )
    scores = score(trained.read(MODEL_TABLE), notifications, hazards)
    scored = trained.write(
        Overwrite(
            SCORE_TABLE,
            _build_labels(notifications, test_from).join(scores, "reference"),
        )
    )
    return scored.write(
        Overwrite(QUALITY_TABLE, evaluate(scored.read(SCORE_TABLE)))
    ).commit("train risk model")
