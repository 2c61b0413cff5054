"""Check the listing page and document queries against the plain Python reference implementation."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise, takewhile

import pytest

from larderwatch.ingest import queries as ingest
from larderwatch.plans import queries as plans
from larderwatch.streaming import queries as streaming
from tests.support import by_hand
from tests.support.compare import assert_same_rows, select_fields, collect_records

ROW_COUNT_COLUMNS = {
    "notifications": "notification_rows",
    "hazards": "hazard_rows",
    "countries": "country_rows",
}


def assert_result_matches(result, expected_rows):
    assert_same_rows(result, select_fields(expected_rows, *result.column_names))


def group_by_reference(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["reference"]].append(row)
    return groups


def read_listing_links(data_dir):
    pages = by_hand.pages(data_dir)
    return [
        page | {"link_no": link_no, "reference": reference}
        for page in pages
        for link_no, reference in enumerate(page["content"].references, 1)
    ]


def get_unpublished_links(data_dir):
    published = group_by_reference(by_hand.table(data_dir, "notifications"))
    return group_by_reference(
        link
        for link in read_listing_links(data_dir)
        if link["reference"] not in published
    )


def get_latest_documents(data_dir, references):
    return by_hand.get_latest_by_reference(
        document
        for document in by_hand.read_accepted_documents(data_dir)
        if document["reference"] in references
    )


def get_latest_usable_documents(data_dir):
    return by_hand.get_latest_by_reference(
        filter(by_hand.is_usable, by_hand.read_accepted_documents(data_dir))
    ).values()


def test_listing_references(result_of, data_dir):
    assert_result_matches(
        result_of(ingest.listing_references), read_listing_links(data_dir)
    )


def test_listing_new_references(result_of, data_dir):
    downloads = group_by_reference(by_hand.documents(data_dir))
    expected = []
    for reference, links in get_unpublished_links(data_dir).items():
        reasons = [document["reason"] for document in downloads[reference]]
        readiness = "ready" if None in reasons else "failed" if reasons else "unfetched"
        first_listed_at = min(link["fetched_at"] for link in links)
        expected.append(
            dict(
                reference=reference,
                links=len(links),
                first_listed_at=first_listed_at,
                downloads=len(reasons),
                readiness=readiness,
            )
        )

    assert_same_rows(result_of(ingest.listing_new_references), expected)


def test_document_quarantine(result_of, data_dir):
    rejected = [
        document for document in by_hand.documents(data_dir) if document["reason"]
    ]
    assert_result_matches(result_of(ingest.document_quarantine), rejected)


@pytest.mark.parametrize("kind", ROW_COUNT_COLUMNS)
def test_parsed_rows(result_of, data_dir, kind):
    expected = [
        row
        for document in by_hand.read_accepted_documents(data_dir)
        for row in document[kind]
    ]
    assert_same_rows(result_of(getattr(ingest, f"parse_{kind}")), expected)


def test_detail_tag_census(result_of, data_dir):
    occurrences_by_tag = defaultdict(list)
    for document in by_hand.documents(data_dir):
        for tag, text in document["details"].items():
            occurrences_by_tag[tag].append((len(text), document["fetched_at"]))
    expected = []
    for tag, occurrences in occurrences_by_tag.items():
        lengths, fetch_times = zip(*occurrences)
        counts = dict(
            document_count=len(lengths),
            empty_count=lengths.count(0),
            longest=max(lengths),
        )
        expected.append(
            dict(
                tag_name=tag,
                **counts,
                first_seen_at=min(fetch_times),
                last_seen_at=max(fetch_times),
            )
        )

    assert_same_rows(result_of(ingest.detail_tag_census), expected)


def test_stale_notifications(result_of, data_dir):
    stored = by_hand.PublishedTablesModel(data_dir).notifications
    expected = []
    for reference, document in get_latest_documents(data_dir, stored).items():
        (latest_row,), stored_row = document["notifications"], stored[reference]
        document_update = by_hand.parse_date(latest_row["last_update"])
        if document_update and document_update > (
            stored_row["last_update"] or date.min
        ):
            dates = dict(
                stored_update=stored_row["last_update"], document_update=document_update
            )
            days_behind = (
                stored_row["last_update"]
                and (document_update - stored_row["last_update"]).days
            )
            expected.append(
                dict(
                    latest_row,
                    **dates,
                    days_behind=days_behind,
                    risk_changed=latest_row["risk_decision"]
                    != (stored_row["risk_decision"] or ""),
                )
            )

    assert_result_matches(result_of(ingest.stale_notifications), expected)


def test_alert_version_history(result_of, data_dir):
    def get_tracked_fields(document):
        return select_fields(
            document["notifications"],
            "reference",
            "notification_status",
            "action_taken",
            "risk_decision",
        )[0]

    expected = []
    for documents in group_by_reference(
        by_hand.read_accepted_documents(data_dir)
    ).values():
        versions = [
            (fields, [document["fetched_at"] for document in group])
            for fields, group in groupby(documents, get_tracked_fields)
        ]
        end_times = [fetch_times[0] for _, fetch_times in versions[1:]] + [None]
        for version_no, ((fields, fetch_times), valid_to) in enumerate(
            zip(versions, end_times), 1
        ):
            expected.append(
                dict(
                    fields,
                    version_no=version_no,
                    valid_from=fetch_times[0],
                    valid_to=valid_to,
                    downloads=len(fetch_times),
                )
            )

    assert_same_rows(result_of(ingest.alert_version_history), expected)


def test_download_retry_queue(result_of, data_dir):
    expected = []
    for reference, documents in group_by_reference(by_hand.documents(data_dir)).items():
        documents.sort(
            key=lambda document: (document["fetched_at"], document["fetch_id"]),
            reverse=True,
        )
        if failed := list(takewhile(lambda document: document["reason"], documents)):
            expected.append(
                {
                    "reference": reference,
                    "failures": len(failed),
                    "last_reason": failed[0]["reason"],
                    "last_success_at": next(
                        (
                            document["fetched_at"]
                            for document in documents[len(failed) :]
                        ),
                        None,
                    ),
                    "last_failure_at": failed[0]["fetched_at"],
                    "retry_at": failed[0]["fetched_at"]
                    + timedelta(hours=min(2 ** (len(failed) - 1), 168)),
                }
            )

    assert_same_rows(result_of(ingest.download_retry_queue), expected)


def test_stage_documents(result_of, data_dir):
    expected = []
    for document in by_hand.read_accepted_documents(data_dir):
        counts = {
            column: len(by_hand.get_rows_within_limits(document, kind))
            for kind, column in ROW_COUNT_COLUMNS.items()
        }
        rejected_count = sum(len(document[kind]) for kind in ROW_COUNT_COLUMNS) - sum(
            counts.values()
        )
        expected.append(dict(document, **counts, refused_rows=rejected_count))

    assert_result_matches(result_of(plans.stage_documents), expected)


def test_load_between(result_of, data_dir):
    listed_references = by_hand.get_listed_references(
        by_hand.select_pages_in_date_range(data_dir, date(2020, 1, 1), date(2021, 2, 1))
    )
    latest_documents = get_latest_documents(data_dir, listed_references)
    model = by_hand.PublishedTablesModel(data_dir).load(latest_documents.values())
    expected = [
        {
            "reference": reference,
            "fetch_id": latest_documents.get(reference, {}).get("fetch_id"),
            "outcome": model.outcomes.get(
                reference, "refused" if reference in latest_documents else "no_document"
            ),
            "last_update": model.notifications.get(reference, {}).get("last_update"),
            **model.child_counts(reference),
        }
        for reference in listed_references
    ]

    assert_same_rows(result_of(plans.load_between), expected)


def test_backfill_months(result_of, data_dir):
    latest_documents = by_hand.get_latest_by_reference(
        by_hand.read_accepted_documents(data_dir)
    )
    expected = []
    for start in (
        date(year, month, 1) for year in range(1997, 2007) for month in range(1, 12)
    ):
        end = start.replace(day=28 if start.month == 2 else 30)
        selected_pages = by_hand.select_pages_in_date_range(data_dir, start, end)
        listed_references = by_hand.get_listed_references(selected_pages)
        matched_documents = [
            latest_documents[reference]
            for reference in listed_references & latest_documents.keys()
        ]
        row_counts = {
            column: sum(
                len(by_hand.get_rows_within_limits(document, kind))
                for document in matched_documents
            )
            for kind, column in ROW_COUNT_COLUMNS.items()
        }
        counts = dict(
            pages_taken=len(selected_pages),
            references_listed=len(listed_references),
            documents_used=len(matched_documents),
        )
        expected.append(dict(min_date=start, max_date=end, **counts, **row_counts))

    assert_same_rows(result_of(plans.backfill_months), expected)


def test_backfill_gaps(result_of, data_dir):
    month_starts = [
        date(year, month, 1) for year in range(1997, 2008) for month in range(1, 13)
    ][:121]
    backfill_windows = [
        (start, start.replace(day=28 if start.month == 2 else 30))
        for start in month_starts[:-1]
        if start.month < 12
    ]
    full_month_windows = pairwise(start - timedelta(days=1) for start in month_starts)

    def select_pages(windows):
        return [
            page
            for window in windows
            for page in by_hand.select_pages_in_date_range(data_dir, *window)
        ]

    covered_references = by_hand.get_listed_references(select_pages(backfill_windows))
    contents = sorted(
        (page["content"] for page in select_pages(full_month_windows)),
        key=lambda content: content.seek_date,
    )
    latest_seek_dates = {
        reference: content.seek_date
        for content in contents
        for reference in content.references
    }
    expected = [
        dict(reference=reference, seek_date=latest_seek_dates[reference])
        for reference in latest_seek_dates.keys() - covered_references
    ]

    assert_same_rows(result_of(plans.backfill_gaps), expected)


def test_stream_listed_references(result_of, data_dir):
    expected_links = {
        reference: links
        for reference, links in get_unpublished_links(data_dir).items()
        if len(reference.rstrip(" ")) > 1
    }

    queue = collect_records(result_of(streaming.stream_listed_references))

    assert sorted(row["reference"] for row in queue) == sorted(expected_links)
    assert all(
        row in select_fields(expected_links[row["reference"]], "reference", "page_id")
        for row in queue
    )


def test_stream_country_totals(result_of, data_dir):
    model = by_hand.PublishedTablesModel().load(get_latest_usable_documents(data_dir))
    assert_same_rows(result_of(streaming.stream_country_totals), model.country_totals())


def test_stream_risk_escalations(result_of, data_dir):
    expected = []
    for first_document, *later_documents in group_by_reference(
        by_hand.read_accepted_documents(data_dir)
    ).values():
        first_risk = first_document["notifications"][0]["risk_decision"]
        serious_documents = [
            document
            for document in later_documents
            if document["notifications"][0]["risk_decision"] == "serious"
        ]
        if first_risk != "serious" and serious_documents:
            expected.append(
                dict(
                    serious_documents[0],
                    first_risk=first_risk,
                    first_seen_at=first_document["fetched_at"],
                    escalated_at=serious_documents[0]["fetched_at"],
                )
            )

    assert_result_matches(result_of(streaming.stream_risk_escalations), expected)


def test_stream_fetch_health(result_of, data_dir):
    reason_counts_by_hour = defaultdict(Counter)
    for document in by_hand.documents(data_dir):
        reason_counts_by_hour[
            document["fetched_at"].replace(minute=0, second=0, microsecond=0)
        ][document["reason"]] += 1
    expected = []
    for hour, reason_counts in reason_counts_by_hour.items():
        total = reason_counts.total()
        failed = reason_counts.total() - reason_counts[None]
        not_fetched = reason_counts["not_fetched"]
        expected.append(
            dict(
                hour_start=hour,
                downloads=total,
                not_fetched=not_fetched,
                unusable=failed - not_fetched,
                failure_rate=failed / total,
            )
        )

    assert_same_rows(result_of(streaming.stream_fetch_health), expected)
