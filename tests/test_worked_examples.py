"""Tests with small tables and hand-calculated results, for queries that are otherwise compared only with SQL.

All alerts and figures are synthetic.
"""

from datetime import date

import pytest

from larderwatch.catalog import discover_queries
from tests.support.builders import make_listing_page_row, write_tables

QUERIES = discover_queries()


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_numbered_rows(id_column, columns, *rows):
    return [
        {id_column: row_id, **row}
        for row_id, row in enumerate(make_rows(columns, *rows), 1)
    ]


@pytest.fixture
def expect(spark):
    def assert_query_result(query_name, data_dir, expected_rows, columns="*"):
        actual = sorted(
            map(
                tuple,
                QUERIES[query_name](spark, data_dir).select(*columns.split()).collect(),
            ),
            key=repr,
        )
        expected = [
            tuple(pytest.approx(v, abs=1e-7) if isinstance(v, float) else v for v in r)
            for r in expected_rows
        ]
        assert (
            len(actual) == len(expected)
            and all(r in expected for r in actual)
            and all(r in actual for r in expected)
        )

    return assert_query_result


@pytest.fixture(scope="module")
def alerts(tmp_path_factory):
    """Alert A is in the earliest year, which the dashboard excludes. E has no date, and Z has no notification."""
    return write_tables(
        tmp_path_factory.mktemp("alerts"),
        notifications=make_rows(
            "reference notification_date notification_from product_category risk_decision",
            ("A", date(2019, 3, 2), "Ar (AR)", "nuts", "serious"),
            ("B", date(2020, 3, 1), "Ar (AR)", "nuts", "serious"),
            ("C", date(2020, 3, 2), "AR  (AR)", "nuts", "Serious"),
            ("D", date(2020, 3, 2), "(XX)", "fish", None),
            ("E", None, "Bo (BO)", None, None),
        ),
        notification_countries=make_numbered_rows(
            "flag_id",
            "reference country flag_type",
            *[
                ("A", "Bo", 0),
                ("B", "Bo", 0),
                ("B", "Bo", 0),
                ("B", "Bo", 1),
                ("B", "Ce", 1),
                ("B", None, 0),
            ],
            *[
                ("B", None, 1),
                ("C", "Bo", 0),
                ("C", "Ce", 1),
                ("C", "BO ", 0),
                ("Z", "Bo", 0),
            ],
        ),
        notification_hazards=make_numbered_rows(
            "hazard_id",
            "reference hazard_category substance",
            *[
                ("A", "mould", "x"),
                ("B", "mould", "x"),
                ("B", "mould", "y"),
                ("C", None, None),
            ],
            *[("D", "metal", None), ("D", "Metal", None), ("Z", "mould", "L" * 256)],
        ),
        staged_notifications=make_numbered_rows(
            "stage_id",
            "batch_id reference last_update subject notification_from",
            (1, "AA", "2/1/2021", "", None),
            (1, "AA", "02/01/2021", "", None),
            (3, "AA", "soon", None, None),
            (3, "B", None, "one", None),
            (3, "B", None, "two", None),
        ),
        staged_hazards=make_rows("batch_id reference", (2, "AA"), (2, "Z")),
        country_gdp=make_rows("country_name gdp_year", ("Ar", "2020")),
        youth_tobacco=make_rows("country survey_year", ("ar ", 2019)),
        listing_pages=[
            make_listing_page_row(1, "3/1/2021", []),
            make_listing_page_row(2, "3/1/2021", []) | {"html": None},
            make_listing_page_row(4, "1/1/2021", []),
            make_listing_page_row(5, "no date", []) | {"start_row": 301},
        ],
    )


def test_alert_fact(expect, alerts):
    expected_rows = [
        ("Bo", "Bo", None, "Ar", 2019, "mould"),
        *[
            ("Bo", "Bo", None, "Ar", 2020, "mould"),
            ("Bo", None, "Bo", "Ar", 2020, "mould"),
        ],
        *[
            ("Ce", None, "Ce", "Ar", 2020, "mould"),
            ("Ar", None, None, "Ar", 2020, "mould"),
        ],
        *[
            ("Bo", "Bo", None, "AR ", 2020, None),
            ("BO ", "BO ", None, "AR ", 2020, None),
        ],
        ("Ce", None, "Ce", "AR ", 2020, None),
        *[
            (None, None, None, None, 2020, "metal"),
            (None, None, None, None, 2020, "Metal"),
        ],
        ("Bo", None, None, "Bo", None, None),
    ]
    expect(
        "alert_fact",
        alerts,
        expected_rows,
        "country origin distribution reported_by alert_year hazard_category",
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        (
            "hazard_totals",
            [("mould", 4, 4 / 6, 1), ("Metal", 1, 1 / 6, 2), ("metal", 1, 1 / 6, 3)],
        ),
        (
            "country_trend_vs_median",
            [
                (c, 2020, n, 1.5, 9)
                for c, n in [("Bo", 3), ("Ce", 2), ("Ar", 1), ("BO ", 1)]
            ],
        ),
        (
            "product_top_hazard",
            [("nuts", "mould", 4, 4, 1), ("fish", "Metal", 1, 2, 2)],
        ),
        ("top_hazard_alerts", [("B", "nuts", "mould", 4), ("D", "fish", "Metal", 1)]),
        ("country_spellings", [("BO ", 1, "Bo", 6)]),
        ("merge_conflicts", [("AA", 3, 2, 2, "last_update,subject", 2)]),
        (
            "origin_distribution_flows",
            [(2020, "Bo", "Ce", 2, 1, 2 / 3), (2020, "BO ", "Ce", 1, 0, 1 / 3)],
        ),
        (
            "repeat_origins",
            [
                ("A", "Bo", "nuts", date(2019, 3, 2), 0, None),
                ("B", "Bo", "nuts", date(2020, 3, 1), 1, 365),
                ("C", "Bo", "nuts", date(2020, 3, 2), 1, 1),
                ("C", "BO ", "nuts", date(2020, 3, 2), 0, None),
            ],
        ),
        (
            "indicator_join_coverage",
            [
                ("Ar", 2019, 1, "none", "loose"),
                ("Ar", 2020, 1, "exact", "none"),
                ("AR ", 2020, 1, "loose", "none"),
                (None, 2020, 1, "none", "none"),
                ("Bo", None, 1, "none", "none"),
            ],
        ),
        (
            "load_audit",
            [
                ("staged_notifications", 1, 0, 2, 2, 1, 1),
                ("staged_notifications", 2, 2, 0, 2, 0, 0),
                ("staged_notifications", 3, 2, 3, 5, 1, 0),
                *(
                    ("staged_hazards", *row)
                    for row in [
                        (1, 0, 0, 0, 0, 0),
                        (2, 0, 2, 2, 2, 2),
                        (3, 2, 0, 2, 0, 0),
                    ]
                ),
                *(
                    ("staged_countries", batch_id, 0, 0, 0, 0, 0)
                    for batch_id in (1, 2, 3)
                ),
            ],
        ),
    ],
)
def test_query_returns_expected_rows(expect, alerts, name, rows):
    expect(name, alerts, rows)


def test_alert_dossiers(expect, alerts):
    expected_rows = [
        ("A", ["Bo"], [], [("mould", "x")]),
        ("B", ["Bo"], ["Bo", "Ce"], [("mould", "x"), ("mould", "y")]),
        ("C", ["BO ", "Bo"], ["Ce"], [("", "")]),
        ("D", [], [], [("Metal", ""), ("metal", "")]),
        ("E", [], [], []),
    ]
    expect(
        "alert_dossiers",
        alerts,
        expected_rows,
        "reference origins destinations hazards",
    )


def test_listing_crawl_health(expect, alerts):
    expect(
        "listing_crawl_health",
        alerts,
        [(4, 1, 1, 1, 2)],
        "pages not_fetched too_few_dates repeated holes",
    )


def test_constraint_checks(spark, alerts):
    checks = QUERIES["constraint_checks"](spark, alerts).collect()

    assert len(checks) == 20
    assert sorted(tuple(check) for check in checks if check.violations) == [
        ("duplicate_key", "staged_notifications", 5, 3),
        ("orphan", "notification_countries", 11, 1),
        ("orphan", "notification_hazards", 7, 1),
        ("orphan", "staged_hazards", 2, 1),
        ("too_long", "notification_hazards", 7, 1),
    ]


def test_change_log_distinguishes_null_from_empty_and_skips_inserts(expect, tmp_path):
    staged_rows = [
        ("AA", "lost", "1/2/2021"),
        ("AA", "", "01/02/2021"),
        ("AA", "older", None),
        ("NEW", "x", None),
    ]
    data_dir = write_tables(
        tmp_path,
        notifications=[dict(reference="AA", last_update=date(2021, 1, 31))],
        staged_notifications=make_numbered_rows(
            "stage_id", "reference subject last_update", *staged_rows
        ),
    )
    expected_rows = [
        ("AA", "subject", None, "", 2),
        ("AA", "last_update", "2021-01-31", "2021-02-01", 2),
    ]
    expect("merge_change_log", data_dir, expected_rows)


def test_spike_requires_five_alerts_and_more_than_three_times_baseline(
    expect, tmp_path
):
    monthly_counts = {
        date(2018, 1, 1): 20,
        date(2019, 1, 1): 5,
        date(2019, 2, 1): 5,
        date(2021, 1, 1): 4,
    }
    alert_dates = [
        month for month, count in monthly_counts.items() for _ in range(count)
    ]
    rows = [
        dict(
            reference=f"R{i}",
            notification_date=alert_date,
            country="Bo",
            flag_type=0,
            hazard_category="mould",
        )
        for i, alert_date in enumerate(alert_dates)
    ]
    data_dir = write_tables(
        tmp_path,
        notifications=rows,
        notification_countries=rows,
        notification_hazards=rows,
    )

    expected_rows = [
        (20, 0.0, True),
        (5, 20 / 12, False),
        (5, 5 / 12, True),
        (4, 0.0, False),
    ]
    expect("hazard_spikes", data_dir, expected_rows, "alerts baseline spike")


@pytest.fixture(scope="module")
def indicators(tmp_path_factory):
    """Four countries with 1 or 2 alerts, a smoking rate of 0 or 1, and GDP values of 1, 2, 3 and 8."""
    countries = [
        ("P", 1, 0.0, "1"),
        ("Q", 2, 0.0, "2"),
        ("R", 1, 1.0, "3"),
        ("S", 2, 1.0, "8"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("indicators"),
        notifications=[
            dict(
                reference=f"{name}{i}",
                notification_from=f"{name} (X)",
                notification_date=date(2020, 1, 1),
            )
            for name, alert_count, _, _ in countries
            for i in range(alert_count)
        ],
        youth_tobacco=[
            dict(country=name, survey_year=2020, data_value=rate)
            for name, _, rate, _ in countries
        ],
        country_gdp=[
            dict(country_name=name, gdp_year="2020", gdp_value=gdp)
            for name, _, _, gdp in countries
        ],
    )


def test_gdp_regression_with_intercept(expect, indicators):
    predictions = [
        ("P", 1.0, 0.0, 1.0),
        ("Q", 2.0, 3.0, -1.0),
        ("R", 3.0, 4.0, -1.0),
        ("S", 8.0, 7.0, 1.0),
    ]
    expect(
        "gdp_regression_intercept",
        indicators,
        [(*row, -3.0, 3.0, 4.0, 25 / 29) for row in predictions],
    )


def test_gdp_regression_by_year(expect, indicators):
    expect(
        "gdp_regression_by_year", indicators, [(2020, 4, 15 / 11, 38 / 11, 778 / 858)]
    )


def test_gdp_regression_leave_one_country_out(expect, indicators):
    fits = {
        "P": (13 / 9, 30 / 9, -4 / 9),
        "Q": (7 / 3, 2.0, -8 / 3),
        "R": (1.0, 6.0, -4.0),
        "S": (1.0, 2.0, 4.0),
    }
    expect(
        "gdp_regression_holdout",
        indicators,
        [(name, 1, *fit, abs(fit[-1])) for name, fit in fits.items()],
    )
