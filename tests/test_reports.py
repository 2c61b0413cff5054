"""Test non-default dashboard selections and report outputs."""

import math
import re
from datetime import date

import pytest
from larderwatch.reports import facts, indicator_files, indicators, queries
from larderwatch.reports.dashboard import Selection
from larderwatch.sources.landing import read_csv_as_text
from larderwatch.sources.tables import read_published_tables, read_table
from tests.support.builders import create_dataframe
from tests.support.compare import run_duckdb_query
from tests.support.sessions import as_if_large, settings

SELECTIONS = [
    Selection("reported_by", years=(2019, 2005), category="alert"),
    Selection("distribution", years=(2016, 2016), hazard="", include_first_year=True),
    Selection("origin", years=(2016, 2016)),
]


def get_matching_instances(selection, data_dir):
    start_year, end_year = sorted(selection.years)
    return [
        row
        for row in run_duckdb_query("instances", data_dir)
        if row["alert_year"]
        in range(start_year + (not selection.include_first_year), end_year + 1)
        and selection.category in ("All", row["notification_category"])
        and selection.hazard in ("All", row["hazard_category"])
    ]


def test_selection_rejects_unknown_dimension():
    with pytest.raises(ValueError, match="dimension"):
        Selection("product_category")


def test_smoking_by_gdp_is_sorted(spark, sample_dir):
    keys = [row[:2] for row in queries.smoking_by_gdp(spark, sample_dir).collect()]
    assert keys == sorted(keys)


def test_loose_name_matching_joins_spelling_variants(spark):
    alerts = [
        dict(notification_from=name, notification_date=date(2020, 1, 1))
        for name in ("CÉLAND (C)", "Céland  (C)")
    ]
    gdp = [dict(country_name="Céland", gdp_year="2020", gdp_value="1")]
    tables = indicators.IndicatorTables(
        create_dataframe(spark, "notifications", alerts),
        create_dataframe(spark, "country_gdp", gdp),
        create_dataframe(spark, "youth_tobacco", []),
    )
    normalized = tables.with_loose_names()

    assert indicators.alerts_by_gdp(tables.notifications, tables.gdp).isEmpty()
    assert indicators.alerts_by_gdp(
        normalized.notifications, normalized.gdp
    ).collect() == [("Céland", 2020, 1.0, 2)]


def test_csv_header_mismatch_fails_load(store, tmp_path):
    (tmp_path / "gdp.csv").write_text(
        "gdp_year,country_name,country_code,gdp_value\n2020,Arland,AR,5\n"
    )
    with pytest.raises(Exception, match="header"):
        indicator_files.load_indicator_files(
            store, str(tmp_path / "gdp.csv"), str(tmp_path / "gdp.csv")
        )
    assert store.snapshot().version == 0


def test_csv_line_with_extra_fields_is_quarantined_intact(spark, store, tmp_path):
    gdp_path = tmp_path / "gdp.csv"
    tobacco_path = tmp_path / "tobacco.csv"
    lines = [
        "country_name,country_code,gdp_year,gdp_value",
        "Arland,AR,2010,1,234,567",
        *["Borvia,BO,2010,5"] * 50,
    ]
    gdp_path.write_text("\n".join(lines))
    tobacco_path.write_text(
        "survey_year,country,survey_site,sex,indicator_name,data_value,sample_size\n"
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        assert (
            read_csv_as_text(spark, str(gdp_path), "country_gdp").rdd.getNumPartitions()
            > 1
        )
        snapshot = indicator_files.load_indicator_files(
            store, str(gdp_path), str(tobacco_path)
        )

    (rejected_row,) = snapshot.read(indicator_files.REJECTED_ROWS_TABLE).collect()
    assert (
        rejected_row.verdict == "bad_line"
        and "Arland,AR,2010,1,234,567" in rejected_row.raw_values
    )
    assert snapshot.count("country_gdp") == 50


def test_alert_instances_shuffles_each_child_table_once(spark, awkward_dir, capsys):
    with as_if_large(spark):
        facts.alert_instances(read_published_tables(spark, awkward_dir)).explain()

    assert capsys.readouterr().out.count("Exchange") == 3
