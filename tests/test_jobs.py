"""Tests for store jobs: input validation, crash recovery, auditing and preservation of unrelated data."""

from datetime import date
from pathlib import Path

import pytest

from larderwatch.plans import backfill, lifecycle, loads, queries, staging
from larderwatch.reports import facts
from larderwatch.schemas import ALERT_TABLES, PUBLISHED_TABLES, STAGED_TABLES
from larderwatch.sources.landing import write_json_lines
from larderwatch.sources.store import Append, Store
from tests.support import by_hand
from tests.support.builders import (
    make_alert_xml,
    make_download_row,
    make_flagged_country_xml,
    create_dataframe,
    make_hazard_xml,
    make_listing_page_row,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_records
from tests.support.stops import SimulatedCrash, stopping_at_commit


def collect_columns(snapshot, table, *columns):
    return sorted(map(tuple, snapshot.read(table).select(*columns).collect()), key=repr)


def assert_same_tables(actual, expected, tables):
    for table in tables:
        assert_same_rows(
            actual.read(table).drop("stage_id"), expected.read(table).drop("stage_id")
        )


def make_staged_row(stage_id, reference, **fields):
    return (
        dict(
            stage_id=stage_id,
            batch_id=stage_id,
            reference=reference,
            last_update="1/1/2021",
        )
        | fields
    )


@pytest.fixture
def filled(store, tmp_path):
    def populate_store(**tables):
        lifecycle.import_tables(
            store, write_tables(tmp_path / "input", **tables), link=True
        )
        return store

    return populate_store


@pytest.fixture
def landing(tmp_path):
    return write_tables(
        tmp_path / "landing",
        listing_pages=[
            make_listing_page_row(1, "10/3/2021", ["new", "OLD", "lost"]),
            make_listing_page_row(2, "no date", ["UNPLACED"]),
            make_listing_page_row(3, "10/2/2021", ["FEB"]),
            make_listing_page_row(4, "10/1/2021", ["JAN"]),
        ],
        alert_documents=[
            make_download_row(1, "NEW", make_alert_xml(Subject="first")),
            make_download_row(
                2,
                "new",
                make_alert_xml(
                    make_hazard_xml() + make_hazard_xml(units=None), Subject="second"
                ),
            ),
            # Synthetic truncated XML.
            make_download_row(3, "NEW", "<Export><Notif"),
            *(
                make_download_row(fetch_id, reference)
                for fetch_id, reference in enumerate(
                    ["OLD", "FEB", "JAN", "UNPLACED"], 4
                )
            ),
        ],
    )


@pytest.fixture
def behind(filled):
    return filled(
        notifications=[
            dict(reference="OLD", subject="stored", notification_date=date(2021, 2, 15))
        ]
    )


class TestLifecycle:
    def test_create_tables_adds_missing_tables_and_preserves_rows(
        self, spark, awkward_dir
    ):
        column_metadata = collect_records(queries.create_tables(spark, awkward_dir))

        existing_counts = {
            table: len(by_hand.table(awkward_dir, table))
            for table in ("notifications", "staged_notifications")
        }
        assert len(column_metadata) == 48
        assert {
            row["table_name"]: row["table_rows"] for row in column_metadata
        } == dict.fromkeys(ALERT_TABLES, 0) | existing_counts
        assert {row["data_type"] for row in column_metadata} == {
            "string",
            "date",
            "int",
            "bigint",
        }

    def test_create_tables_is_idempotent(self, store):
        assert (
            lifecycle.create_tables(store).version
            == lifecycle.create_tables(store).version
            == 1
        )

    def test_clear_tables_applies_actions_in_sequence(self, spark, awkward_dir):
        report = {
            (row[0], row[1]): row[2:]
            for row in queries.clear_tables(spark, awkward_dir).collect()
        }

        for table in ALERT_TABLES:
            assert report["truncate", table] == (
                len(by_hand.table(awkward_dir, table)),
                True,
                0,
            )
            assert report["all", table] == (0, False, None)
            assert report["delete", table] == (None, False, None)

    def test_unknown_action_raises_and_leaves_store_unchanged(self, behind):
        before = behind.snapshot()
        with pytest.raises(ValueError, match="wipe"):
            lifecycle.clear_tables(behind, "wipe")
        assert behind.snapshot() == before

    def test_delete_preserves_linked_input_files(self, behind, tmp_path):
        lifecycle.clear_tables(behind)
        assert behind.snapshot().tables == {}
        assert (tmp_path / "input" / "notifications.parquet").exists()

    def test_delete_removes_current_run_data_and_lists_earlier_data_as_unused(
        self, spark, store, awkward_dir
    ):
        lifecycle.import_tables(
            Store(spark, store.location), awkward_dir, ["notifications"]
        )
        lifecycle.import_tables(store, awkward_dir, ["staged_hazards"])

        lifecycle.clear_tables(store, "delete")

        assert [Path(folder).parent.name for folder in store.unused_folders()] == [
            "notifications"
        ]

    def test_import_rejects_non_empty_target_table(self, behind, awkward_dir):
        with pytest.raises(ValueError, match="already has rows in notifications"):
            lifecycle.import_tables(behind, awkward_dir)


class TestStaging:
    def test_quarantines_only_invalid_rows(self, spark, store):
        partly_invalid_xml = make_alert_xml(
            make_hazard_xml(sampled="x" * 11) + make_hazard_xml(),
            make_flagged_country_xml(orig=None) + make_flagged_country_xml(orig="0"),
        )
        downloads_df = create_dataframe(
            spark,
            "alert_documents",
            [
                make_download_row(1, "aa", partly_invalid_xml),
                make_download_row(2, "BB", None),
            ],
        )

        snapshot = staging.stage_documents(store, downloads_df)

        assert [snapshot.count(table) for table in STAGED_TABLES] == [1, 1, 1]
        assert collect_columns(
            snapshot, "staged_countries", "reference", "flag_type"
        ) == [("AA", 2)]
        assert collect_columns(
            snapshot, staging.QUARANTINED_DOCUMENTS, "fetch_id", "reason"
        ) == [(2, "not_fetched")]
        quarantined = collect_columns(
            snapshot, staging.QUARANTINED_ROWS, "table_name", "reason"
        )
        assert quarantined == [
            ("staged_countries", "missing_child"),
            ("staged_hazards", "too_long"),
        ]

    def test_ids_continue_from_imported_rows_in_download_time_order(
        self, spark, filled
    ):
        store = filled(staged_notifications=[make_staged_row(40, "AA")])
        downloads = [
            make_download_row(1, "AA", hours=9),
            make_download_row(2, "AA", hours=3),
            make_download_row(3, "AA", hours=9),
        ]

        snapshot = staging.stage_documents(
            store, create_dataframe(spark, "alert_documents", downloads)
        )

        ordered_rows = (
            snapshot.read("staged_notifications")
            .orderBy("stage_id")
            .select("batch_id", "fetch_id")
            .collect()
        )
        assert ordered_rows == [(40, None), (41, 2), (41, 1), (41, 3)]

    def test_stage_ids_are_contiguous_and_raise_on_overflow(self, spark, filled):
        store = filled(
            staged_notifications=[make_staged_row(2**63 - 4, "AA") | {"batch_id": 1}]
        )
        downloads_df = create_dataframe(
            spark,
            "alert_documents",
            [make_download_row(1, "AA"), make_download_row(2, "AA")],
        ).repartition(3)

        snapshot = staging.stage_documents(store, downloads_df)

        assert collect_columns(snapshot, "staged_notifications", "stage_id") == [
            (2**63 - 4,),
            (2**63 - 3,),
            (2**63 - 2,),
        ]
        with pytest.raises(OverflowError, match="no room"):
            staging.stage_documents(store, downloads_df)

    def test_batch_ids_are_not_reused_after_clear_or_import(self, spark, store, filled):
        staging.stage_documents(
            store,
            create_dataframe(spark, "alert_documents", [make_download_row(1, "AA")]),
        )

        assert staging.next_batch_id(lifecycle.clear_tables(store)) == 2
        assert (
            staging.next_batch_id(
                filled(staged_hazards=[dict(batch_id=22, reference="AA")]).snapshot()
            )
            == 23
        )

    def test_preserves_text_in_nested_tags(self, spark, store):
        xml_text = make_alert_xml(
            make_hazard_xml("<b>E.</b> coli"), Subject="mould <i>in</i> figs"
        )

        snapshot = staging.stage_documents(
            store,
            create_dataframe(
                spark, "alert_documents", [make_download_row(1, "AA", xml_text)]
            ),
        )

        assert collect_columns(snapshot, "staged_notifications", "subject") == [
            ("mould in figs",)
        ]
        assert collect_columns(snapshot, "staged_hazards", "substance") == [
            ("E. coli",)
        ]

    def test_keep_head_truncates_long_text_to_its_prefix(self, spark, store):
        downloads_df = create_dataframe(
            spark,
            "alert_documents",
            [make_download_row(1, "AA", make_alert_xml(Product="h" * 255 + "t" * 300))],
        )
        snapshot = staging.stage_documents(store, downloads_df, keep="head")
        assert collect_columns(snapshot, "staged_notifications", "product") == [
            ("h" * 255,)
        ]


class TestPublishing:

    def test_same_value_in_adjacent_column_is_a_conflict(self, spark, tmp_path):
        rows = [
            make_staged_row(1, "AA", product="figs"),
            make_staged_row(2, "AA", product_category="figs"),
        ]
        assert (
            queries.merge_plan(spark, write_tables(tmp_path, staged_notifications=rows))
            .first()
            .has_conflict
        )

    def test_fact_table_is_rebuilt_on_first_refresh_and_after_truncate(self, behind):
        assert facts.refresh_facts(behind.snapshot()).count(facts.FACT_TABLE) == 1
        assert (
            facts.refresh_facts(lifecycle.clear_tables(behind, "truncate")).count(
                facts.FACT_TABLE
            )
            == 0
        )


class TestLoads:
    def test_load_latest_uses_latest_valid_document_and_quarantines_invalid_input(
        self, behind, landing
    ):
        result = loads.load_latest(behind, landing, "2021-05-01")

        outcomes = {
            row.reference: (row.fetch_id, row.outcome)
            for row in result.fates().collect()
        }
        assert outcomes == dict(
            NEW=(2, "inserted"),
            OLD=(4, "updated"),
            FEB=(5, "inserted"),
            LOST=(None, "no_document"),
        )
        assert collect_columns(
            result.after, staging.QUARANTINED_PAGES, "page_id", "reason"
        ) == [(2, "too_few_dates")]
        assert collect_columns(
            result.after, staging.QUARANTINED_DOCUMENTS, "xml_text"
        ) == [("<Export><Notif",)]
        assert collect_columns(
            result.after, staging.QUARANTINED_ROWS, "fetch_id", "reason"
        ) == [(2, "missing_child")]
        audit_row = (
            behind.history()
            .filter("version = 2 AND table_name = 'notifications'")
            .first()
        )
        assert (audit_row.rows_before, audit_row.rows_after) == (1, 3)

    def test_restarts_before_and_after_commit_do_not_stage_duplicates(
        self, behind, landing
    ):
        with stopping_at_commit(1), pytest.raises(SimulatedCrash):
            loads.load_latest(behind, landing, "2021-05-01")
        assert behind.snapshot().version == 1

        first_load, second_load = (
            loads.load_latest(behind, landing, "2021-05-01") for _ in range(2)
        )

        assert behind.snapshot().count("staged_notifications") == 3
        assert_same_rows(second_load.fates(), first_load.fates())

    def test_reload_leaves_published_tables_unchanged(self, store, landing):
        first_load = loads.load_between(store, landing, "2021-01-01", "2021-04-01")
        second_load = loads.load_between(store, landing, "2021-01-01", "2021-04-02")

        assert second_load.after.version == first_load.after.version + 1
        assert_same_tables(second_load.after, first_load.after, PUBLISHED_TABLES)
        assert_same_tables(
            second_load.after,
            first_load.after,
            [staging.QUARANTINED_PAGES, staging.QUARANTINED_DOCUMENTS],
        )

    def test_new_only_skips_published_references(self, behind, landing):
        snapshot = loads.load_latest(behind, landing, "2021-05-01", new_only=True).after
        assert ("OLD", "stored") in collect_columns(
            snapshot, "notifications", "reference", "subject"
        )
        assert snapshot.count("notifications") == 3

    @pytest.mark.parametrize(
        "bounds", [("2020-01-01", "2020-06-01"), ("2021-04-01", "2021-04-01")]
    )
    def test_date_range_without_listed_alerts_is_a_noop(
        self, store, landing, tmp_path, bounds
    ):
        assert loads.load_between(store, landing, *bounds).fates().count() == 0
        assert not (tmp_path / "store").exists()

    @pytest.mark.parametrize(
        "bound", ["2021-1-1", "20210101", "01/01/2021", "2021-02-30", "2021-01-01 ", ""]
    )
    def test_rejects_invalid_date_bound(self, store, landing, bound):
        with pytest.raises(ValueError):
            loads.load_between(store, landing, bound, "2021-04-01")

    def test_rebuild_replaces_alerts_and_preserves_other_data(
        self, spark, behind, tmp_path
    ):
        downloads = [
            make_download_row(1, "AA", make_alert_xml(Subject="new"), hours=5),
            make_download_row(2, "aa"),
            make_download_row(3, "X"),
        ]
        write_json_lines(
            create_dataframe(spark, "alert_documents", downloads),
            str(tmp_path / "lines"),
        )
        behind.snapshot().write(
            Append("country_gdp", create_dataframe(spark, "country_gdp", [{}]))
        ).mark("stream", 7).commit("x")

        rebuilt = loads.rebuild(behind, str(tmp_path / "lines"))

        assert collect_columns(rebuilt, "notifications", "reference", "subject") == [
            ("AA", "new")
        ]
        assert collect_columns(rebuilt, "staged_notifications", "fetch_id") == [(1,)]
        quarantined = collect_columns(
            rebuilt, staging.QUARANTINED_DOCUMENTS, "fetch_id", "reason", "xml_text"
        )
        assert quarantined == [(3, "short_reference", make_alert_xml())]
        assert (rebuilt.count("country_gdp"), rebuilt.marks["stream"]) == (1, 7)


class TestBackfill:
    def test_month_windows(self):
        default_windows = backfill.month_windows(2004, 2)
        calendar_windows = backfill.month_windows(2004, 2, whole_calendar=True)

        assert (len(default_windows), default_windows[0]) == (
            22,
            (date(2004, 11, 1), date(2004, 11, 30)),
        )
        assert default_windows[-1].max_date == date(2003, 1, 30)
        assert (date(2004, 2, 1), date(2004, 2, 28)) in default_windows
        assert (
            len(calendar_windows),
            calendar_windows[0].max_date,
            calendar_windows[10].max_date,
        ) == (24, date(2004, 12, 31), date(2004, 2, 29))

    def test_resumed_backfill_matches_uninterrupted_run(
        self, spark, store, landing, tmp_path
    ):
        baseline_store = Store(spark, str(tmp_path / "unbroken"))
        expected_df = backfill.backfill(baseline_store, landing, 2021, 1)
        with stopping_at_commit(2), pytest.raises(SimulatedCrash):
            backfill.backfill(store, landing, 2021, 1, windows_per_commit=6)
        assert store.snapshot().count(backfill.BACKFILLED_WINDOWS) == 6

        assert_same_rows(
            backfill.backfill(store, landing, 2021, 1, windows_per_commit=6),
            expected_df,
        )

        tables = [
            *STAGED_TABLES,
            staging.QUARANTINED_DOCUMENTS,
            staging.QUARANTINED_ROWS,
        ]
        assert_same_tables(store.snapshot(), baseline_store.snapshot(), tables)
        assert store.snapshot().count("notifications") == 0
        assert_same_rows(backfill.backfill(store, landing, 2021, 1), expected_df)
        assert store.snapshot().version == 2
        assert (
            lifecycle.clear_tables(store, "truncate").count(backfill.BACKFILLED_WINDOWS)
            == 0
        )
