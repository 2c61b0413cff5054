"""Tests for store pruning, repair and reconciliation, and for how much data incremental updates read."""

import os
import re
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from larderwatch.plans import (
    backfill,
    lifecycle,
    loads,
    queries,
    reconciling,
    repair,
    staging,
)
from larderwatch.schemas import HAZARD_FIELDS, NOTIFICATION_FIELDS
from larderwatch.sources.partitions import TableMetadata
from tests.support import by_hand
from tests.support.builders import (
    make_alert_xml,
    make_download_row,
    create_dataframe,
    make_listing_page_row,
    write_table,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import as_if_large


def stage_downloads(store, *downloads):
    return staging.stage_documents(
        store, create_dataframe(store.spark, "alert_documents", downloads)
    )


def get_subjects_by_reference(snapshot):
    return dict(snapshot.read("notifications").select("reference", "subject").collect())


def test_repair_preserves_ids_records_removal_reasons_and_is_idempotent(
    store, tmp_path
):
    hazard_values = [
        (7, "AA", date(1900, 1, 1)),
        (9, "AA", None),
        (8, "AA", date(2020, 1, 1)),
        (1, "ZZ", None),
    ]
    hazards = [
        dict(hazard_id=hazard_id, reference=reference, sampling_date=day)
        for hazard_id, reference, day in hazard_values
    ]
    input_dir = write_tables(
        tmp_path / "in",
        notifications=[dict(reference="AA")],
        notification_hazards=hazards,
    )
    lifecycle.import_tables(store, input_dir, link=True)

    with as_if_large(store.spark):
        first_snapshot, second_snapshot = (
            repair.repair_store(store).after for _ in range(2)
        )

    sampling_dates_by_id = dict(
        first_snapshot.read("notification_hazards")
        .select("hazard_id", "sampling_date")
        .collect()
    )
    assert sampling_dates_by_id == {7: None, 8: date(2020, 1, 1)}
    assert dict(
        second_snapshot.read("removed_hazards").select("hazard_id", "reason").collect()
    ) == {9: "repeated", 1: "orphan"}
    assert_same_rows(
        second_snapshot.read("notification_hazards"),
        first_snapshot.read("notification_hazards"),
    )


def test_reconcile_matches_reference_implementation(result_of, data_dir):
    usable_documents = by_hand.get_latest_by_reference(
        filter(by_hand.is_usable, by_hand.read_accepted_documents(data_dir))
    ).values()
    stores = (
        by_hand.PublishedTablesModel(data_dir),
        by_hand.PublishedTablesModel().load(usable_documents),
    )
    expected = []
    for reference in stores[0].notifications | stores[1].notifications:
        old, new = (store.notifications.get(reference) for store in stores)
        row = {
            "differing_columns": sorted(
                field
                for field in NOTIFICATION_FIELDS
                if old and new and old[field] != new[field]
            )
        }
        for kind, fields in {
            "hazards": HAZARD_FIELDS,
            "countries": ("country", "flag_type"),
        }.items():
            old_children, new_children = (
                {
                    tuple(map(child.get, fields))
                    for child in store.children[kind][reference]
                    if parent
                }
                for store, parent in zip(stores, (old, new))
            )
            row |= {
                f"{kind}_only_old": len(old_children - new_children),
                f"{kind}_only_new": len(new_children - old_children),
            }
        verdict = (
            "only_new"
            if not old
            else (
                "only_old" if not new else "different" if any(row.values()) else "equal"
            )
        )
        expected.append({"reference": reference, **row, "verdict": verdict})

    assert_same_rows(result_of(queries.reconcile_stores), expected)


def test_reconcile_writes_differing_rows_with_source_store(store, tmp_path):
    def write_input(name, *countries):
        flags = [
            dict(flag_id=flag_id, reference="AA", country=country)
            for flag_id, country in enumerate(countries)
        ]
        return write_tables(
            tmp_path / name,
            notifications=[dict(reference="AA")],
            notification_countries=flags,
        )

    snapshot = reconciling.reconcile(
        write_input("old", None, "Ar", "Ar"), write_input("new", "Ar", ""), store
    )

    assert dict(
        snapshot.read("differing_countries").select("store", "country").collect()
    ) == {"new": "", "old": None}
    assert snapshot.count("differing_notifications") == 0


@pytest.mark.parametrize("size", [nullcontext, as_if_large])
def test_reconcile_ignores_orphan_rows_whose_parent_is_in_other_store(
    store, tmp_path, size
):
    flags = [
        dict(flag_id=flag_id, reference=reference, country="Ar")
        for flag_id, reference in enumerate(["AA", "BB", "CC", None] * 9)
    ]
    old_dir, new_dir = (
        write_tables(
            tmp_path / reference,
            notifications=[dict(reference=reference)],
            notification_countries=flags,
        )
        for reference in ("AA", "BB")
    )

    with size(store.spark):
        diff_df = reconciling.reconcile(old_dir, new_dir, store).read(
            "differing_countries"
        )

    assert sorted(diff_df.select("store", "reference").collect()) == [
        ("new", "BB"),
        ("old", "AA"),
    ]


def test_reconcile_shuffles_child_row_content_once(store, awkward_dir, capsys):
    with patch.object(
        TableMetadata, "save", autospec=True, side_effect=TableMetadata.save
    ) as save_spy:
        reconciling.reconcile(awkward_dir, awkward_dir, store)

    written_dfs = {table.name: df for (table, _, df), _ in save_spy.call_args_list}
    written_dfs["differing_hazards"].explain()

    assert (
        len(
            re.findall(r"Exchange hashpartitioning.*substance", capsys.readouterr().out)
        )
        == 1
    )


def test_rebuild_landing_files_are_compressed(spark, tmp_path):
    downloads = [
        make_download_row(fetch_id, f"2020.{fetch_id:05}") for fetch_id in range(300)
    ]

    with patch.object(loads, "rebuild", wraps=loads.rebuild) as rebuild_spy:
        assert (
            queries.reconcile_stores(
                spark, write_tables(tmp_path, alert_documents=downloads)
            ).count()
            == 300
        )

    _, landing_dir = rebuild_spy.call_args.args
    landed_bytes = sum(
        file.stat().st_size for file in Path(urlparse(landing_dir).path).glob("part-*")
    )
    assert 0 < landed_bytes < sum(len(row["xml_text"]) for row in downloads) / 4


class TestIncrementalLoads:
    BOUNDS = ("2021-01-01", "2021-04-01")

    def test_second_load_skips_already_processed_files(self, store, tmp_path):
        pages_dir = tmp_path / "listing_pages.parquet"
        documents_dir = tmp_path / "alert_documents.parquet"
        write_table(
            pages_dir / "1.parquet",
            "listing_pages",
            [make_listing_page_row(1, "1/3/2021", ["AA", "BB"])],
        )
        first_batch = [
            make_download_row(
                fetch_id, reference, make_alert_xml(Subject="old"), hours=5
            )
            for fetch_id, reference in enumerate(["AA", "BB", "CC"])
        ]
        write_table(documents_dir / "1.parquet", "alert_documents", first_batch)
        loads.load_between(store, str(tmp_path), *self.BOUNDS)
        for file in (pages_dir / "1.parquet", documents_dir / "1.parquet"):
            # Deliberately corrupt the file while preserving its size and timestamps.
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        write_table(
            pages_dir / "2.parquet",
            "listing_pages",
            [make_listing_page_row(2, "1/2/2021", ["CC"])],
        )
        second_batch = [
            make_download_row(6, "AA", make_alert_xml(Subject="new")),
            make_download_row(7, "BB", make_alert_xml(Subject="late"), hours=4),
        ]
        write_table(documents_dir / "2.parquet", "alert_documents", second_batch)

        snapshot = loads.load_between(store, str(tmp_path), *self.BOUNDS).after

        assert get_subjects_by_reference(snapshot) == {
            "AA": "new",
            "BB": "old",
            "CC": "old",
        }

    def test_modified_file_with_same_size_is_reloaded(self, store, tmp_path):
        landing_dir = write_tables(
            tmp_path / "in",
            listing_pages=[make_listing_page_row(1, "1/3/2021", ["AA"])],
        )
        file = Path(landing_dir, "alert_documents.parquet")
        sizes = set()
        for subject in ("mould in fags", "mould in figs"):
            write_table(
                file,
                "alert_documents",
                [
                    make_download_row(
                        1, "AA", make_alert_xml(Subject=subject, Product="nuts")
                    )
                ],
            )
            sizes.add(file.stat().st_size)

            assert get_subjects_by_reference(
                loads.load_between(store, landing_dir, *self.BOUNDS).after
            ) == {"AA": subject}
        assert len(sizes) == 1


def test_backfill_reports_and_stages_all_pages_on_first_day_of_month(
    spark, store, tmp_path
):
    dates_by_reference = {
        "LATER": "2/12/2006",
        "AA": "1/12/2006",
        "BB": "1/12/2006",
        "CC": "1/12/2006",
        "NOV": "20/11/2006",
    }
    landing_dir = write_tables(
        tmp_path / "in",
        listing_pages=[
            make_listing_page_row(page_id, day, [reference])
            for page_id, (reference, day) in enumerate(dates_by_reference.items(), 1)
        ],
        alert_documents=[
            make_download_row(fetch_id, reference)
            for fetch_id, reference in enumerate(dates_by_reference)
        ],
    )

    backfill.backfill(store, landing_dir, 2006, 1, whole_calendar=True)

    assert {
        row.reference for row in store.snapshot().read("staged_notifications").collect()
    } == set(dates_by_reference)
    assert {
        row.reference
        for row in queries.backfill_gaps(spark, landing_dir, 2006, 1).collect()
    } == set(dates_by_reference) - {"NOV"}
