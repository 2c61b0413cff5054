"""Test the models against direct linear algebra, their mathematical invariants and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from larderwatch.functions.distributions import omnibus_statistic, t_critical
from larderwatch.models import forecast, gdp_regression, hazard_category, queries, risk
from larderwatch.models.splits import TEST_FROM
from larderwatch.reports.indicators import read_indicator_tables
from larderwatch.sources.tables import read_published_tables
from tests.support import by_hand
from tests.support.builders import create_dataframe, write_tables
from tests.support.compare import (
    assert_same_rows,
    select_fields,
    collect_records,
    run_duckdb_query,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def observations(filled_dir):
    """Return the predictors, target and OLS residuals, sorted by country and GDP."""
    regression_pdf = pd.DataFrame(
        run_duckdb_query("regression_rows", filled_dir)
    ).sort_values(["country", "y"])
    x = regression_pdf[["a", "b"]].to_numpy()
    y = regression_pdf["y"].to_numpy()
    return x, y, y - x @ np.linalg.lstsq(x, y)[0]


class TestRegression:
    def test_report_matches_spark_ml_and_is_stored(self, spark, filled_dir, store):
        observations_df = gdp_regression.observations(
            read_indicator_tables(spark, filled_dir)
        )
        features_df = VectorAssembler(
            inputCols=gdp_regression.PREDICTORS, outputCol="features"
        ).transform(observations_df)
        model = LinearRegression(
            labelCol="gdp_value", fitIntercept=False, solver="normal"
        ).fit(features_df)
        summary = model.summary
        margin_of_error = t_critical(summary.degreesOfFreedom) * np.array(
            summary.coefficientStandardErrors
        )

        report_df = queries.gdp_regression_report(spark, filled_dir, store.location)

        expected = {
            "term": gdp_regression.PREDICTORS,
            "coefficient": model.coefficients.toArray(),
            "std_error": summary.coefficientStandardErrors,
            "t_value": summary.tValues,
            "p_value": summary.pValues,
            "ci_low": model.coefficients.toArray() - margin_of_error,
            "ci_high": model.coefficients.toArray() + margin_of_error,
            "observations": [summary.numInstances] * 2,
            "r_squared": [summary.r2] * 2,
        }
        assert report_df.toArrow().to_pydict() == {
            name: pytest.approx(list(values)) for name, values in expected.items()
        }
        assert_same_rows(store.snapshot().read("regression_coefficients"), report_df)
        assert store.snapshot().count("regression_statistics") == 1
        assert {
            row.reason for row in store.snapshot().read("unreadable_gdp").collect()
        } == {"bad_year", "bad_value"}

    def test_perfect_fit_returns_null_for_undefined_statistics(self, spark, tmp_path):
        rates = dict(zip("ABCD", (1.1, 2.3, 5.7, 9.9)))
        data_dir = write_tables(
            tmp_path,
            notifications=[
                dict(
                    reference=c,
                    notification_from=f"{c} (X)",
                    notification_date=date(2020, 1, 1),
                )
                for c in rates
            ],
            country_gdp=[
                dict(country_name=c, gdp_year="2020", gdp_value=str(3 + 7 * rate))
                for c, rate in rates.items()
            ],
            youth_tobacco=[
                dict(country=c, survey_year=2020, data_value=rate)
                for c, rate in rates.items()
            ],
        )
        report_df = queries.gdp_regression_report(spark, data_dir).select(
            "coefficient", "std_error", "t_value", "r_squared"
        )
        diagnostics = queries.gdp_regression_diagnostics(spark, data_dir).first()

        assert report_df.collect() == [
            (pytest.approx(3), 0, None, 1),
            (pytest.approx(7), 0, None, 1),
        ]
        assert all(
            diagnostics[name] is None
            for name in ("f_statistic", "aic", "skewness", "durbin_watson")
        )
        assert queries.gdp_regression_robust(spark, data_dir).isEmpty()


class TestClassifiers:
    def test_risk_model_meets_holdout_auc_and_saved_model_scores_new_alerts(
        self, spark, sample_dir, store
    ):
        decisions = {
            row["reference"]: row["risk_decision"]
            for row in by_hand.table(sample_dir, "notifications")
        }

        scores = queries.risk_decision_model(
            spark, sample_dir, store.location
        ).toPandas()

        test_scores = scores[scores["split_name"] == "test"]
        is_serious = test_scores["reference"].map(decisions) == "serious"
        auc = (
            test_scores["p_serious"].rank()[is_serious].mean()
            - (is_serious.sum() + 1) / 2
        ) / (~is_serious).sum()
        assert sorted(scores["reference"]) == sorted(decisions)
        assert auc >= 0.84
        assert store.snapshot().read(
            risk.QUALITY_TABLE
        ).first().area_under_roc == pytest.approx(auc, abs=1e-12)
        unseen_df = create_dataframe(
            spark,
            "notifications",
            [dict(reference="AA", product_category="unheard of")],
        )
        model_df = store.snapshot().read(risk.MODEL_TABLE)
        (prediction,) = risk.score(
            model_df, unseen_df, read_published_tables(spark, sample_dir).hazards
        ).collect()
        assert 0 < prediction.p_serious < 1

    def test_risk_scores_ignore_test_labels_duplicates_and_partitioning(
        self, spark, awkward_dir, store
    ):
        notifications_df, hazards_df, _ = read_published_tables(spark, awkward_dir)
        masked_decision = F.when(
            F.col("notification_date") < TEST_FROM, F.col("risk_decision")
        ).otherwise("serious")

        def compute_scores(*tables):
            scores_df = risk.train_and_score(*tables, store).read(risk.SCORE_TABLE)
            return dict(scores_df.select("reference", "p_serious").collect())

        baseline = compute_scores(notifications_df, hazards_df)
        assert len(baseline) == notifications_df.count() and all(
            0 < p < 1 for p in baseline.values()
        )
        relabelled_df = notifications_df.withColumn("risk_decision", masked_decision)
        assert (
            compute_scores(relabelled_df, hazards_df.union(hazards_df).repartition(5))
            == baseline
        )

    def test_suggested_categories_match_held_out_labels(self, spark, sample_dir, store):
        categories_by_reference = defaultdict(set)
        for row in by_hand.table(sample_dir, "notification_hazards"):
            categories_by_reference[row["reference"]] |= {row["hazard_category"]} - {
                None,
                "",
            }

        rows = collect_records(
            queries.hazard_category_model(spark, sample_dir, store.location)
        )

        accuracy = np.mean(
            [
                row["predicted"] == row["label"]
                for row in rows
                if row["split_name"] == "test"
            ]
        )
        assert accuracy >= 0.85
        assert store.snapshot().read(
            hazard_category.QUALITY_TABLE
        ).first().accuracy == pytest.approx(accuracy)
        for row in rows:
            categories = categories_by_reference[row["reference"]]
            assert row["label"] == (min(categories) if len(categories) == 1 else None)

    def test_suggestions_ignore_case_and_test_labels(self, spark, awkward_dir, store):
        notifications_df, hazards_df, _ = read_published_tables(spark, awkward_dir)
        train_hazards_df = hazards_df.join(
            notifications_df.where(F.col("notification_date") < TEST_FROM),
            "reference",
            "left_semi",
        )

        def compute_suggestions(*tables):
            return collect_records(
                hazard_category.train_and_suggest(*tables, store).read(
                    hazard_category.SUGGESTION_TABLE
                )
            )

        baseline = compute_suggestions(notifications_df, hazards_df)
        actual = compute_suggestions(
            notifications_df.withColumn("subject", F.upper("subject")), train_hazards_df
        )
        train_labels = {
            row["label"] for row in baseline if row["split_name"] == "train"
        }
        assert {row["predicted"] for row in baseline} <= train_labels
        assert_same_rows(
            *(
                select_fields(rows, "reference", "predicted", "confidence")
                for rows in (actual, baseline)
            )
        )

    def test_matches_tokens_whose_length_changes_when_uppercased(self, table):
        labels_by_subject = {
            "Süßstoff": "additives",
            "Blei": "metals",
            "Zinn": "metals",
        }
        columns = "subject label product_category split_name"
        rules = hazard_category.train(
            table(
                columns,
                [(*example, "", "train") for example in labels_by_subject.items()] * 2,
            )
        )

        suggestions_df = hazard_category.suggest_categories(
            rules,
            table("reference subject product_category", [("AA", "SÜSSSTOFF", "")]),
        )

        assert suggestions_df.first().predicted == "additives"

    def test_returns_row_per_alert_without_training_data(self, spark, tmp_path):
        data_dir = write_tables(tmp_path, notifications=[dict(reference="AA")])
        assert queries.risk_decision_model(spark, data_dir).collect() == [
            ("AA", "unlabelled", 0.5, "serious")
        ]
        assert queries.hazard_category_model(spark, data_dir).collect() == [
            ("AA", "unlabelled", None, None, 0.0)
        ]


def test_countries_are_assigned_to_nearest_centroid(spark, filled_dir):
    flags, hazards = (
        pd.DataFrame(by_hand.table(filled_dir, f"notification_{suffix}"))
        for suffix in ("countries", "hazards")
    )
    origins = flags[flags["flag_type"] == 0]
    findings = origins.merge(hazards)[
        ["reference", "country", "hazard_category"]
    ].drop_duplicates()
    counts = pd.crosstab(findings["country"], findings["hazard_category"]).drop(
        index="", columns="", errors="ignore"
    )
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        queries.country_hazard_clusters(spark, filled_dir)
        .toPandas()
        .set_index("country")
        .sort_index()
    )

    centroids = profiles.groupby(result["cluster_no"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result["cluster_no"].drop_duplicates()) == [1, 2, 3, 4, 5]
    assert result["findings"].to_dict() == counts.sum(axis=1).to_dict()
    assert result["top_hazard"].to_dict() == counts.idxmax(axis=1).to_dict()
    assert list(result["distance"]) == pytest.approx(
        distances[range(len(result)), result["cluster_no"] - 1], abs=1e-9
    )
    assert list(result["distance"]) == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, sample_dir):
    counts = Counter(
        (
            by_hand.parse_reporter_country(row["notification_from"]),
            row["product_category"],
            row["notification_date"].replace(day=1),
        )
        for row in by_hand.table(sample_dir, "notifications")
        if row["notification_date"]
    )
    series_keys = {
        key[:2] for key in counts if None not in key and 1997 <= key[2].year <= 2018
    }

    result_df = queries.monthly_alert_forecast(spark, sample_dir)

    rows = result_df.collect()
    assert Counter(row[:2] for row in rows) == dict.fromkeys(series_keys, 12)
    assert all(row.actual == counts[row[:3]] and row.forecast >= 0 for row in rows)
    baseline_sse = sum(
        (row.actual - counts[*row[:2], row.month_start.replace(year=2018)]) ** 2
        for row in rows
    )
    assert sum((row.actual - row.forecast) ** 2 for row in rows) < 0.7 * baseline_sse
    history_df = read_published_tables(spark, sample_dir).notifications.where(
        F.year("notification_date") <= 2018
    )
    assert_same_rows(
        forecast.forecast_months(history_df, 1997, 2019).drop("actual"),
        result_df.drop("actual"),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.gdp_regression_report,
        queries.gdp_regression_diagnostics,
        queries.gdp_regression_robust,
        queries.risk_decision_model,
        queries.hazard_category_model,
        queries.country_hazard_clusters,
        queries.monthly_alert_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
