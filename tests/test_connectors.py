"""Tests for the downloader against a file-backed portal, and for the database sync against embedded Derby."""

import os
import uuid
from dataclasses import replace
from datetime import date
from email import message_from_string
from io import BytesIO
from urllib.error import HTTPError
from urllib.request import urlopen
from urllib.response import addinfourl

import pytest

from larderwatch.plans import lifecycle, loads
from larderwatch.plans.download import (
    FAILED_REQUESTS,
    IncompleteCrawlError,
    download,
    download_documents,
)
from larderwatch.plans.refresh import refresh
from larderwatch.schemas import STAGED_TABLES, Alerts
from larderwatch.sources.portal import PortalConfig
from larderwatch.sources.tables import read_table, read_tables
from tests.support.builders import (
    make_alert_xml,
    create_dataframe,
    make_listing_html,
    write_tables,
)


@pytest.fixture
def portal(tmp_path):
    """A portal with 40 listing pages a year apart, one alert each. Page 2 and page 1's alert can't be fetched."""
    for page_index in set(range(40)) - {2}:
        (tmp_path / f"list-{100 * page_index + 1}").write_text(
            make_listing_html(f"1/6/{2021 - page_index}", [f"é {page_index}"]), "utf-8"
        )
        if page_index != 1:
            (tmp_path / f"case-É {page_index}").write_text(
                make_alert_xml(Subject=f"µ {page_index}"), "utf-8"
            )
    (tmp_path / "list-4001").write_text("<p>No more alerts.</p>")
    urls = (
        f"{tmp_path.as_uri()}/list-{{start_row}}",
        f"{tmp_path.as_uri()}/case-{{reference}}",
    )
    return PortalConfig(*urls, connections=2, retry_pauses=())


@pytest.fixture
def behind(store, tmp_path):
    """A stale store whose latest alert is from 2018."""
    existing_rows = [
        dict(reference=f"É {page_index}", notification_date=date(2018, 1, 1))
        for page_index in (1, 3)
    ]
    lifecycle.import_tables(
        store, write_tables(tmp_path / "input", notifications=existing_rows), link=True
    )
    return store


def test_crawl_skips_failed_requests_and_produces_loadable_output(
    spark, portal, store, tmp_path, caplog
):
    landing_dir = str(tmp_path / "landing")

    crawl = download(spark, portal, landing_dir, "2018-01-01", "2020-12-31")

    succeeded = {row.reference: row.error is None for row in crawl.documents.collect()}
    assert succeeded == {"É 1": False, "É 3": True, "É 4": True}
    assert "1 of 3 requests for alert_documents failed" in caplog.text
    assert "1 of 5 requests for listing_pages failed" in caplog.text
    loaded_df = loads.load_between(
        store, landing_dir, "2018-01-01", "2020-12-31"
    ).notifications()
    assert sorted(row.subject for row in loaded_df.collect()) == ["µ 3", "µ 4"]


def test_crawls_reach_last_page_and_assign_unique_ids(spark, portal, tmp_path):
    landing_dir = str(tmp_path / "landing")
    for start_row in (1, 3501):
        download(spark, portal, landing_dir, "1900-01-01", "2022-01-01", start_row)

    pages, documents = (
        df.toPandas()
        for df in read_tables(spark, landing_dir, "listing_pages", "alert_documents")
    )

    assert pages["page_id"].is_unique and documents["fetch_id"].is_unique
    assert pages.groupby("crawl_id")["html"].count().to_dict() == {1: 39, 2: 5}
    assert len(documents) == 44


def test_crawl_continues_after_sixteen_consecutive_page_failures(
    spark, portal, tmp_path
):
    for page_index in range(16, 32):
        (tmp_path / f"list-{100 * page_index + 1}").unlink()

    crawl = download(
        spark, portal, str(tmp_path / "landing"), "1900-01-01", "2022-01-01"
    )

    assert {f"É {page_index}" for page_index in range(32, 40)} < {
        row.reference for row in crawl.documents.collect()
    }
    failure_counts_df = (
        spark.read.parquet(f"{tmp_path}/landing/{FAILED_REQUESTS}.parquet")
        .groupBy("table_name", "cause")
        .count()
    )
    assert sorted(failure_counts_df.collect()) == [
        ("alert_documents", "unreachable", 1),
        ("listing_pages", "unreachable", 17),
    ]


def test_refresh_downloads_and_publishes_from_high_water_mark(portal, behind, tmp_path):
    # Synthetic truncated XML.
    (tmp_path / "case-É 4").write_text("<Export><Notif")

    outcomes_df = refresh(
        behind, portal, str(tmp_path / "landing"), "2022-01-01"
    ).fates()

    assert sorted(outcomes_df.drop("last_update").collect()) == [
        ("É 0", 200, None, "inserted", 1, 1),
        ("É 1", None, "unreachable", "failed", 0, 0),
        ("É 3", 200, None, "updated", 1, 1),
        ("É 4", 200, "malformed", "failed", 0, 0),
    ]
    assert [
        behind.snapshot().count(table)
        for table in ("notifications", "quarantined_documents")
    ] == [3, 2]


def test_refresh_fails_when_listing_is_unreachable(portal, behind, tmp_path):
    unreachable_portal = replace(
        portal, listing_url=f"{tmp_path.as_uri()}/moved-{{start_row}}"
    )

    with pytest.raises(IncompleteCrawlError, match="no usable page"):
        refresh(behind, unreachable_portal, str(tmp_path / "landing"), "2022-01-01")

    assert behind.snapshot().version == 1
    assert [path.name for path in (tmp_path / "landing").iterdir()] == [
        f"{FAILED_REQUESTS}.parquet"
    ]


def test_404_listing_page_is_treated_as_empty(portal, behind, tmp_path):
    def fake_open_url(url, timeout):
        if url.endswith("list-101"):
            raise HTTPError(url, 404, "Not Found", message_from_string(""), None)
        return urlopen(url, timeout=timeout)

    result = refresh(
        behind,
        replace(portal, open_url=fake_open_url),
        str(tmp_path / "landing"),
        "2022-01-01",
    )

    assert result.fates().isEmpty() and behind.snapshot().version == 1


def test_fetch_uses_declared_encoding_and_reports_undecodable_bytes(
    portal, table, tmp_path
):
    text = '<?xml version="1.0" encoding="ISO-8859-1"?><a>µ â é</a>'
    bodies = {
        "LATIN": text.encode("iso-8859-1"),
        "WIDE": "<a>µ</a>".encode("utf-16"),
        "WRONG": b"<a>\xb5</a>",
    }
    for reference, body in bodies.items():
        (tmp_path / f"case-{reference}").write_bytes(body)

    responses_df = portal.fetch_documents(table("reference", zip(bodies))).select(
        "reference", "xml_text", "cause"
    )

    expected = [
        ("LATIN", text, None),
        ("WIDE", "<a>µ</a>", None),
        ("WRONG", None, "undecodable"),
    ]
    assert sorted(responses_df.collect()) == expected


def test_http_errors_and_timeouts_are_retried_then_recorded_with_cause(
    spark, table, tmp_path
):
    requested_urls = []

    def fake_open_url(url, timeout):
        """Stub the network with synthetic responses from a fictitious portal."""
        requested_urls.append(url)
        if url.endswith("SLOW") or requested_urls.count(url) == 1:
            raise TimeoutError(f"no answer in {timeout} seconds")
        headers = message_from_string("Content-Type: text/xml; charset=iso-8859-1")
        if url.endswith("BUSY"):
            raise HTTPError(url, 503, "Service Unavailable", headers, None)
        return addinfourl(BytesIO("<a>µg</a>".encode("iso-8859-1")), headers, url, 200)

    urls = "https://portal.invalid/{start_row}", "https://portal.invalid/{reference}"
    portal = PortalConfig(*urls, retry_pauses=(0,), open_url=fake_open_url)

    download_documents(
        portal,
        str(tmp_path),
        table("reference", [["FINE"], ["FINE"], ["BUSY"], ["SLOW"]]),
    )

    documents_df = read_table(spark, str(tmp_path), "alert_documents").select(
        "reference", "http_status", "xml_text"
    )
    assert sorted(documents_df.collect()) == [
        ("BUSY", 503, None),
        ("FINE", 200, "<a>µg</a>"),
        ("SLOW", None, None),
    ]
    failed_df = spark.read.parquet(f"{tmp_path}/{FAILED_REQUESTS}.parquet").orderBy(
        "url"
    )
    assert [row.cause for row in failed_df.collect()] == ["http_error", "timeout"]


@pytest.fixture
def one_alert(spark):
    row = dict(stage_id=1, batch_id=1, reference="AA", flag_type=1)
    return Alerts(*(create_dataframe(spark, table, [row]) for table in STAGED_TABLES))
