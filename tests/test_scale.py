"""Test cluster-scale behaviour: non-broadcast code paths, shuffle output loss and query plans."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larderwatch.catalog import discover_queries
from larderwatch.operators import joins
from tests.support.compare import assert_same_rows, collect_records
from tests.support.sessions import as_if_large, losing_shuffle_output, settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


class TestSkewSafeJoin:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_standard_joins(self, spark, table, how):
        rng = random.Random(3)
        keys = ["hot"] * 6 + ["warm"] * 2 + ["a", "b", None]
        df = table(
            "key value",
            [(rng.choice([*keys, "unmatched"]), rng.randrange(50)) for _ in range(150)],
        )
        lookup_x_df, lookup_y_df = (
            table(f"key {name}", [(rng.choice(keys), i) for i in range(12)])
            for name in "xy"
        )

        with as_if_large(spark):
            actual = collect_records(
                joins.skew_safe_join(df, lookup_x_df, lookup_y_df, on=["key"], how=how)
            )

        assert_same_rows(
            actual, df.join(lookup_x_df, "key", how).join(lookup_y_df, "key", how)
        )

    @pytest.mark.parametrize(
        "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
    )
    def test_hot_key_is_distributed_across_partitions(self, spark, columns):
        skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        df = (
            spark.range(30_000, numPartitions=64)
            .withColumn("key", skewed_key)
            .select(*columns)
        )
        lookup_df = spark.range(30_000).toDF("key")
        shuffle_conf = {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
        }

        def max_partition_fraction(joined_df):
            return (
                max(
                    Counter(joined_df.select(F.spark_partition_id()).collect()).values()
                )
                / 30_000
            )

        with as_if_large(spark), settings(spark, shuffle_conf):
            assert max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
            assert (
                max_partition_fraction(joins.skew_safe_join(df, lookup_df, on=["key"]))
                < 2 / 16
            )

    @pytest.mark.parametrize(
        "extra",
        [
            "'x' AS `odd.``name`",
            "'x' AS _Slice",
            "array(struct(map(1, 2))) AS maps",
            "parse_json('1') AS any",
        ],
    )
    def test_hot_key_join_preserves_columns_of_any_name_and_type(self, spark, extra):
        df = spark.range(40).selectExpr("0L AS key", extra)

        with as_if_large(spark):
            joined_df = joins.skew_safe_join(df, spark.range(3).toDF("key"), on=["key"])

            assert joined_df.columns == df.columns and joined_df.count() == 40

    def test_small_side_is_broadcast_without_salting(self, spark, plan_of):
        df = spark.range(10**12).withColumn("key", F.col("id") % 3)
        plan = plan_of(
            joins.skew_safe_join(df, spark.range(10).toDF("key"), on=["key"])
        )
        assert "BroadcastHashJoin" in plan and "_slice" not in plan


def test_prefilter_applies_only_to_small_key_sets(spark):
    df = spark.range(1000)
    assert joins.prefilter_by_keys(df, spark.range(10), "id").count() == 10
    assert joins.prefilter_by_keys(df, spark.range(900), "id") is df
    with as_if_large(spark):
        assert joins.prefilter_by_keys(df, spark.range(10), "id") is df


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_alerts",
        "backfill_months",
        "download_retry_queue",
        "hazard_category_model",
        "risk_decision_model",
    ],
)
def test_salted_queries_match_unsalted_results(spark, awkward_dir, name):
    expected = collect_records(QUERIES[name](spark, awkward_dir))
    with as_if_large(spark):
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["alert_version_history", "stage_documents"])
def test_rows_and_ids_are_stable_after_shuffle_output_loss(spark, awkward_dir, name):
    expected = collect_records(QUERIES[name](spark, awkward_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


def test_selection_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["filtered_country_map"](spark, sample_dir))

    assert (
        "EqualTo(notification_category,alert)" in plan
        and "EqualTo(hazard_category,pesticide traces)" in plan
    )
    assert not any(column in plan for column in ("subject", "substance", "flag_id"))


def test_documents_are_parsed_once_and_listing_pages_avoid_python_udfs(
    spark, sample_dir, plan_of
):
    assert (
        plan_of(QUERIES["parse_notifications"](spark, sample_dir)).count(
            "parse_alert_xml("
        )
        == 1
    )
    assert "Python" not in plan_of(QUERIES["listing_references"](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "country_totals",
        "alerts_smoking_gdp",
        "merge_plan",
        "store_status",
        "load_audit",
    ],
)
def test_queries_respect_broadcast_threshold(spark, sample_dir, plan_of, name):
    with as_if_large(spark):
        plan = plan_of(QUERIES[name](spark, sample_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan
