"""Test the streaming jobs with late-arriving data, revisions, restarts and replayed batches."""

import os
from dataclasses import replace
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from larderwatch.plans.lifecycle import CURRENT_DOCUMENTS
from larderwatch.schemas import PUBLISHED_TABLES
from larderwatch.sources.landing import ParquetStreamSource, replay_as_stream
from larderwatch.sources.tables import read_table
from larderwatch.streaming import live_totals, loading, monitors
from tests.support.builders import (
    make_alert_xml,
    make_download_row,
    make_flagged_country_xml,
    create_dataframe,
    make_timestamp,
    make_listing_page_row,
    write_table,
)
from tests.support.compare import collect_records
from tests.support.stops import stopping_at_commit


class LandingZone:
    """Landing directories where tests write one file per micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count(1)

    def stream(self, table_name):
        (self.folder / table_name).mkdir(parents=True, exist_ok=True)
        return ParquetStreamSource(
            str(self.folder / table_name), files_per_batch=1
        ).read(self.spark, table_name)

    def drop(self, table_name, *rows, dated=None):
        file_number = next(self.numbers)
        path = self.folder / table_name / f"{file_number}.parquet"
        write_table(path, table_name, rows)
        os.utime(path, (0, dated or 1_600_000_000 + file_number))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def table(snapshot, table_name, *columns):
    return sorted(
        tuple(row.values())
        for row in collect_records(snapshot.read(table_name).select(*columns or "*"))
    )


@pytest.mark.parametrize("afterwards", [False, True])
def test_stateful_job_processes_input_exactly_once_across_restart(
    landing, store, afterwards
):
    job = monitors.fetch_health(landing.stream("alert_documents"))
    for fetch_id, xml in enumerate([make_alert_xml(), None, ""]):
        landing.drop("alert_documents", make_download_row(fetch_id, "AA", xml, hours=0))
    with stopping_at_commit(3, afterwards), pytest.raises(StreamingQueryException):
        job.catch_up(store)

    assert table(job.catch_up(store), monitors.FETCH_HEALTH_TABLE) == [
        (make_timestamp(), 3, 1, 1, 2 / 3)
    ]


def test_batch_is_retried_after_concurrent_commit(landing, store):
    job = monitors.fetch_health(landing.stream("alert_documents"))
    for fetch_id in (1, 2):
        landing.drop("alert_documents", make_download_row(fetch_id, "AA", hours=0))

    def apply_batch_with_one_conflict(snapshot, batch):
        if "rival" not in snapshot.marks:
            snapshot.mark("rival", True).commit("rival")
        return job.apply_batch(snapshot, batch)

    final_snapshot = replace(job, apply_batch=apply_batch_with_one_conflict).catch_up(
        store
    )

    assert final_snapshot.marks["rival"] and table(
        final_snapshot, monitors.FETCH_HEALTH_TABLE, "downloads"
    ) == [(2,)]


def test_file_with_old_modification_time_is_not_skipped(landing, store):
    job = monitors.fetch_health(landing.stream("alert_documents"))
    landing.drop("alert_documents", make_download_row(1, "AA", hours=900))
    job.catch_up(store)
    landing.drop(
        "alert_documents", make_download_row(2, "AA", hours=0), dated=1_000_000_000
    )

    assert table(job.catch_up(store), monitors.FETCH_HEALTH_TABLE, "hour_start") == [
        (make_timestamp(),),
        (make_timestamp(900),),
    ]


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, store, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    source = replay_as_stream(
        read_table(spark, awkward_dir, "alert_documents"),
        str(tmp_path / "replay"),
        batches=3,
    )
    job = monitors.fetch_health(source.read(spark, "alert_documents"))

    assert job.catch_up(store).marks[job.name]["batch_no"] == 2
    assert spark.conf.getAll == original_conf


def test_load_publishes_latest_document_and_stages_replayed_batch_once(landing, store):
    job = loading.load_documents(landing.stream("alert_documents"))
    landing.drop(
        "alert_documents", make_download_row(2, "AA", make_alert_xml(Subject="middle"))
    )
    landing.drop(
        "alert_documents",
        make_download_row(3, "aa", make_alert_xml(hazards=None, Subject="newest")),
    )
    with stopping_at_commit(3, afterwards=True), pytest.raises(StreamingQueryException):
        job.catch_up(store)
    landing.drop(
        "alert_documents", make_download_row(1, "AA", make_alert_xml(Subject="late"))
    )

    final_snapshot = job.catch_up(store)

    assert table(final_snapshot, "notifications", "subject") == [("newest",)]
    assert (
        final_snapshot.count("notification_hazards"),
        final_snapshot.count("notification_countries"),
    ) == (0, 1)
    assert table(final_snapshot, "staged_notifications", "batch_id", "fetch_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


def test_late_stale_document_does_not_rewrite_partitions(landing, store):
    job = loading.load_documents(landing.stream("alert_documents"))
    landing.drop("alert_documents", make_download_row(2, "AA"))
    before = job.catch_up(store)
    landing.drop("alert_documents", make_download_row(1, "AA"))

    after = job.catch_up(store)

    assert after.count("staged_notifications") == 2
    for table_name in (CURRENT_DOCUMENTS, *PUBLISHED_TABLES):
        assert (
            after.read(table_name).inputFiles()
            == before.read(table_name).inputFiles()
            != []
        )


def test_download_queue_never_overwrites_or_duplicates_references(
    spark, landing, store
):
    job = loading.queue_downloads(
        landing.stream("listing_pages"),
        create_dataframe(spark, "notifications", [dict(reference="PP")]),
    )
    landing.drop(
        "listing_pages",
        make_listing_page_row(5, "1/1/2021", ["aa", "AA", "pp", "X ", ""]),
    )
    with stopping_at_commit(2, afterwards=True), pytest.raises(StreamingQueryException):
        job.catch_up(store)
    landing.drop("listing_pages", make_listing_page_row(1, "1/1/2021", ["AA", "BB"]))

    assert table(job.catch_up(store), loading.DOWNLOAD_QUEUE_TABLE) == [
        ("AA", 5),
        ("BB", 1),
    ]


def test_country_totals_retract_counts_from_superseded_revision(landing, store):
    job = live_totals.country_totals(landing.stream("alert_documents"))
    landing.drop(
        "alert_documents",
        make_download_row(
            1,
            "AA",
            make_alert_xml(
                flagged=make_flagged_country_xml() + make_flagged_country_xml(orig="0")
            ),
        ),
    )
    assert table(job.catch_up(store), live_totals.COUNTRY_TOTALS_TABLE) == [
        ("Borvia", 2021, 2, 1)
    ]

    landing.drop(
        "alert_documents",
        make_download_row(2, "AA", make_alert_xml(flagged="", DateOfCase="1/1/2020")),
    )
    assert table(job.catch_up(store), live_totals.COUNTRY_TOTALS_TABLE) == [
        ("Arland", 2020, 1, 1)
    ]


def test_staged_row_moves_published_alert_to_another_group(spark, landing, store):
    published_row = dict(
        reference="AA",
        notification_from="Arland (AR)",
        notification_date=date(2020, 1, 1),
    )
    gdp = [
        dict(country_name=name, gdp_year="2020", gdp_value="5")
        for name in ("Arland", "Borvia")
    ]
    static_dfs = create_dataframe(
        spark, "notifications", [published_row | {"last_update": date.max}]
    ), create_dataframe(spark, "country_gdp", gdp)
    job = live_totals.alerts_by_gdp(landing.stream("staged_notifications"), *static_dfs)
    assert table(job.catch_up(store), live_totals.GDP_MART_TABLE) == [
        ("Arland", 2020, 5.0, 1)
    ]

    staged_row = dict(
        stage_id=1,
        reference="AA",
        notification_from="Borvia (BO)",
        notification_date="1/1/2020",
    )
    landing.drop("staged_notifications", staged_row)
    assert table(job.catch_up(store), live_totals.GDP_MART_TABLE) == [
        ("Borvia", 2020, 5.0, 1)
    ]


def test_late_serious_document_retracts_escalation(landing, store):
    job = monitors.risk_escalations(landing.stream("alert_documents"))
    landing.drop(
        "alert_documents",
        make_download_row(2, "AA", make_alert_xml(RiskDecision="undecided")),
        make_download_row(3, "AA"),
    )
    assert table(job.catch_up(store), monitors.RISK_ESCALATIONS_TABLE) == [
        ("AA", "undecided", make_timestamp(2), make_timestamp(3), 3)
    ]

    landing.drop("alert_documents", make_download_row(1, "AA"))
    assert table(job.catch_up(store), monitors.RISK_ESCALATIONS_TABLE) == []


def test_fetch_delays_update_on_late_data_from_either_stream(landing, store):
    job = monitors.fetch_delays(
        landing.stream("listing_pages"), landing.stream("alert_documents")
    )

    def run_and_collect_delays():
        return table(
            job.catch_up(store),
            monitors.FETCH_DELAYS_TABLE,
            "listed_at",
            "downloaded_at",
            "overdue",
        )

    landing.drop("alert_documents", make_download_row(1, "aa", hours=368))
    assert run_and_collect_delays() == []
    landing.drop(
        "listing_pages",
        make_listing_page_row(1, "1/1/2021", ["AA"])
        | {"fetched_at": make_timestamp(200)},
    )
    assert run_and_collect_delays() == [
        (make_timestamp(200), make_timestamp(368), False)
    ]
    landing.drop(
        "listing_pages",
        make_listing_page_row(2, "1/1/2021", ["AA"])
        | {"fetched_at": make_timestamp(200, -1)},
    )
    assert run_and_collect_delays() == [(make_timestamp(200, -1), None, True)]
    landing.drop(
        "alert_documents",
        make_download_row(2, "AA", hours=250),
        make_download_row(3, "AA", None, hours=210),
    )
    assert run_and_collect_delays() == [
        (make_timestamp(200, -1), make_timestamp(250), False)
    ]
