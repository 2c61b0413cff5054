"""Predict an alert's hazard category from its subject line using a decision list (Yarowsky, 1994).

Each token and each product category becomes a rule that predicts its most frequent label with a confidence score.
An alert is classified by its highest-confidence rule. Subjects mix one highly predictive token, usually the
substance, with many weakly predictive ones, so summing over all tokens would dilute the signal.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import materialize, ensure_parallelism
from larderwatch.functions.text import is_non_empty
from larderwatch.models.splits import TEST_FROM, split_name
from larderwatch.operators.joins import skew_safe_join
from larderwatch.sources.store import Overwrite, Snapshot, Store

MODEL_TABLE = "hazard_rules"
SUGGESTION_TABLE = "hazard_suggestions"
QUALITY_TABLE = "hazard_rules_quality"


def _extract_features() -> Column:
    """Return an array of the distinct lowercase subject tokens, the product category and a catch-all feature."""
    # Uppercasing first also case-folds letters such as 'ß', which have no single-character uppercase mapping.
    normalized = F.lower(F.concat_ws("", F.upper("subject")))
    tokens = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    product = F.concat_ws("", F.lit("product: "), "product_category")
    return F.concat(F.array_distinct(tokens), F.array(product, F.lit("*")))


def label_alerts(
    notifications: DataFrame, hazards: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Return notifications with ``split_name`` and ``label`` (the hazard category, if there is exactly one)."""
    labels = (
        hazards.filter(is_non_empty("hazard_category"))
        .groupBy("reference")
        .agg(
            F.when(
                F.min("hazard_category") == F.max("hazard_category"),
                F.min("hazard_category"),
            ).alias("label")
        )
    )
    split = split_name(F.col("label"), test_from).alias("split_name")
    return notifications.join(labels, "reference", "left").select(
        "reference", "subject", "product_category", "label", split
    )


def train(labelled_df: DataFrame) -> DataFrame:
    """Learn one rule per feature (``clue``) in the training split: a ``predicted`` category and its ``confidence``."""
    counts = (
        labelled_df.filter(F.col("split_name") == "train")
        .select("label", F.explode(_extract_features()).alias("clue"))
        .groupBy("clue", "label")
        .agg(F.count("*").alias("alerts"))
    )
    # Add a pseudo-count to the denominator so that a feature seen only once doesn't get a confidence of 1.
    return counts.groupBy("clue").agg(
        F.max(F.struct("alerts", "label"))["label"].alias("predicted"),
        (F.max("alerts") / (F.sum("alerts") + 1)).alias("confidence"),
    )


def suggest_categories(rules: DataFrame, alerts: DataFrame) -> DataFrame:
    """Replace each alert's ``subject`` and ``product_category`` with its highest-confidence rule's prediction."""
    passthrough_cols = alerts.drop("subject", "product_category").columns
    features = alerts.select(
        *passthrough_cols, F.explode(_extract_features()).alias("clue")
    )
    return (
        skew_safe_join(features, rules, on=["clue"], how="left")
        .groupBy(*passthrough_cols)
        .agg(F.max(F.struct("confidence", "predicted")).alias("best"))
        .select(
            *passthrough_cols,
            "best.predicted",
            F.zeroifnull("best.confidence").alias("confidence"),
        )
    )


def evaluate(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the row count and accuracy of the test split."""
    is_correct = F.col("predicted").eqNullSafe(F.col("label"))
    test_df = suggestions.filter(F.col("split_name") == "test")
    return test_df.agg(
        F.count("*").alias("test_rows"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def train_and_suggest(
    notifications: DataFrame,
    hazards: DataFrame,
    output: Store,
    test_from: date = TEST_FROM,
) -> Snapshot:
    """Train the model and write its rules, per-alert suggestions and test metrics in one commit."""
    labelled_df = materialize(
        label_alerts(ensure_parallelism(notifications), hazards, test_from), "labelled"
    )
    trained = output.snapshot().write(Overwrite(MODEL_TABLE, train(labelled_df)))
    scored = trained.write(
        Overwrite(
            SUGGESTION_TABLE, suggest_categories(trained.read(MODEL_TABLE), labelled_df)
        )
    )
    metrics_write = Overwrite(QUALITY_TABLE, evaluate(scored.read(SUGGESTION_TABLE)))
    return scored.write(metrics_write).commit("train hazard rules")
