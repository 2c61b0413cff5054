"""Row-by-row reference implementation of the load jobs in plain Python, using different parsers from the library."""

import re
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

LENGTH_LIMITS = defaultdict(
    lambda: 255, reference=100, subject=500, notification_date=100, last_update=100
)
LENGTH_LIMITS.update(distribution_status=1000, sampling_date=10)
TEXT_TAGS = "Subject ActionTaken NotificationFrom DistributionStatus Product ProductCategory RiskDecision".split()
HAZARD_TAGS = {
    "Substance": "substance",
    "Category": "hazard_category",
    "AnalyticalResult": "analytical_result",
    "Units": "units",
    "SamplingDate": "sampling_date",
}


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_date(text, separator="/"):
    match = re.fullmatch(
        separator.join(["([0-9]{1,2})", "([0-9]{1,2})", "([0-9]{4})"]),
        (text or "").strip(" "),
    )
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def parse_reporter_country(text):
    return text[: text.index("(") - 1] if text and text.find("(") > 0 else None


class ListingPageParser(HTMLParser):
    """Extract a listing page's references in document order and its dates in descending order."""

    def __init__(self, html):
        super().__init__()
        self.references, self.dates, self.run = [], [], ""
        self.feed(html or "")
        self.dates.sort(reverse=True)
        self.seek_date = self.dates[2] if len(self.dates) > 2 else None

    def handle_starttag(self, tag, attrs):
        self.end_run()
        hrefs = [
            value for name, value in attrs if name == "href" and "REFERENCE=" in value
        ]
        self.references += [href.split("REFERENCE=", 1)[1].upper() for href in hrefs]

    def handle_data(self, data):
        """Buffer text, since a text node with an unescaped '<' arrives in multiple chunks."""
        self.run += data

    def end_run(self, *markup):
        if parsed_date := parse_date(self.run.strip()):
            self.dates.append(parsed_date)
        self.run = ""

    handle_endtag = handle_comment = handle_decl = end_run


@cache
def pages(data_dir):
    return [
        row | {"content": ListingPageParser(row["html"])}
        for row in table(data_dir, "listing_pages")
    ]


def select_pages_in_date_range(data_dir, min_date, max_date):
    """Select pages for a date range, scanning each crawl in order through its first page on or before min_date."""
    selected_pages, stop_row_by_crawl = [], {}
    for row in sorted(pages(data_dir), key=lambda row: row["start_row"]):
        seek_date = row["content"].seek_date
        if seek_date and row["start_row"] <= stop_row_by_crawl.get(
            row["crawl_id"], row["start_row"]
        ):
            if seek_date <= min_date:
                stop_row_by_crawl[row["crawl_id"]] = row["start_row"]
            if seek_date <= max_date and min_date < max_date:
                selected_pages.append(row)
    return selected_pages


def get_listed_references(selected_pages):
    return {
        reference for row in selected_pages for reference in row["content"].references
    }


def _get_child_elements(parents, tag=None):
    elements = [
        node
        for parent in parents
        for node in parent.childNodes
        if node.nodeType == node.ELEMENT_NODE
    ]
    return [element for element in elements if tag in (None, element.tagName)]


def _get_node_text(node):
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(_get_node_text, node.childNodes))


def _get_text_by_tag(parents):
    return {
        child.tagName: _get_node_text(child) for child in _get_child_elements(parents)
    }


def _parse_document(row):
    document = row | {
        "reference": row["reference"].upper(),
        "reason": None,
        "details": {},
    }
    if row["xml_text"] is None:
        return document | {"reason": "not_fetched"}
    try:
        body = _get_child_elements(
            [minidom.parseString(row["xml_text"]).documentElement], "Notification"
        )
    except ExpatError:
        return document | {"reason": "malformed"}
    details = document["details"] = _get_text_by_tag(
        _get_child_elements(body, "Details")
    )
    if not {"NotificationType", *TEXT_TAGS} <= details.keys():
        return document | {"reason": "missing_tag"}
    if not details["NotificationType"]:
        return document | {"reason": "empty_type"}

    document_key = {"fetch_id": row["fetch_id"], "reference": document["reference"]}
    fields = document_key | {
        "notification_date": details.get("DateOfCase", ""),
        "last_update": details.get("LastUpdate", ""),
    }
    for name, part in zip(
        ("type", "category", "source", "status"),
        details["NotificationType"].split("-") + [""] * 3,
    ):
        fields[f"notification_{name}"] = part.strip()
    for tag in TEXT_TAGS:
        name = re.sub("(?<=.)(?=[A-Z])", "_", tag).lower()
        fields[name] = details[tag][LENGTH_LIMITS[name] :] or details[tag]

    def extract_rows(section, required_tags):
        numbered_rows = enumerate(
            (
                _get_text_by_tag([element])
                for element in _get_child_elements(
                    _get_child_elements(body, section), "row"
                )
            ),
            1,
        )
        return [
            (document_key | {"row_no": row_no}, values)
            for row_no, values in numbered_rows
            if set(required_tags) <= values.keys()
        ]

    hazards = [
        key | {HAZARD_TAGS[tag]: values[tag] for tag in HAZARD_TAGS}
        for key, values in extract_rows("Hazards", HAZARD_TAGS)
    ]
    countries = [
        key
        | {
            "country": values["Country"],
            "flag_type": [values["Orig"], values["Distr"], "1"].index("1"),
        }
        for key, values in extract_rows("Flagged", ("Country", "Distr", "Orig"))
    ]
    return document | {
        "notifications": [fields],
        "hazards": hazards,
        "countries": countries,
    }


@cache
def documents(data_dir):
    return [_parse_document(row) for row in table(data_dir, "alert_documents")]


def read_accepted_documents(data_dir):
    """Return the documents that passed validation, ordered by fetch time, oldest first."""
    accepted = [
        document for document in documents(data_dir) if document["reason"] is None
    ]
    return sorted(
        accepted, key=lambda document: (document["fetched_at"], document["fetch_id"])
    )


def get_latest_by_reference(ordered_documents):
    return {document["reference"]: document for document in ordered_documents}


def get_rows_within_limits(document, kind):
    """Return the document's "notifications", "hazards" or "countries" rows that satisfy the column length limits."""

    def is_within_limit(name, value):
        limit = (
            255 if (kind, name) == ("countries", "reference") else LENGTH_LIMITS[name]
        )
        return not isinstance(value, str) or len(value) <= limit

    return [
        row
        for row in document[kind]
        if all(is_within_limit(*field) for field in row.items())
    ]


def is_usable(document):
    return (
        bool(get_rows_within_limits(document, "notifications"))
        and len(document["reference"].rstrip(" ")) > 1
    )


class PublishedTablesModel:
    """In-memory model of the published tables, keyed by reference and upserted one document at a time."""

    def __init__(self, data_dir=None):
        self.notifications, self.outcomes = {}, {}
        self.children = {"hazards": defaultdict(list), "countries": defaultdict(list)}
        if data_dir:
            self.notifications = {
                row["reference"]: row for row in table(data_dir, "notifications")
            }
            for kind, rows_by_reference in self.children.items():
                for row in table(data_dir, f"notification_{kind}"):
                    rows_by_reference[row["reference"]].append(row)

    def load(self, parsed_documents, whole_alerts=False):
        for document in parsed_documents:
            reference = document["reference"]
            if is_usable(document):
                (row,) = document["notifications"]
                self.outcomes[reference] = (
                    "updated" if reference in self.notifications else "inserted"
                )
                self.notifications[reference] = row | {
                    name: parse_date(row[name])
                    for name in ("notification_date", "last_update")
                }
            hazards = [
                row
                | {"row_no": 0, "sampling_date": parse_date(row["sampling_date"], "-")}
                for row in get_rows_within_limits(document, "hazards")
            ]
            new_child_rows = {
                "hazards": [
                    dict(fields) for fields in {tuple(row.items()) for row in hazards}
                ],
                "countries": [
                    row | {"flag_type": min(row["flag_type"], 1)}
                    for row in get_rows_within_limits(document, "countries")
                ],
            }
            for kind, rows in new_child_rows.items():
                if rows or whole_alerts:
                    self.children[kind][reference] = (
                        rows if reference in self.notifications else []
                    )
        return self

    def child_counts(self, reference):
        return {
            "hazard_rows": len(self.children["hazards"][reference]),
            "country_rows": len(self.children["countries"][reference]),
        }

    def report(self):
        return [
            {
                "fetch_id": None,
                **row,
                "outcome": self.outcomes.get(reference, "kept"),
                **self.child_counts(reference),
            }
            for reference, row in self.notifications.items()
        ]

    def country_totals(self):
        instances, alerts = Counter(), defaultdict(set)
        for reference, row in self.notifications.items():
            flags = {
                (flag["country"], flag["flag_type"])
                for flag in self.children["countries"][reference]
            }
            categories = {
                hazard["hazard_category"]
                for hazard in self.children["hazards"][reference]
            }
            for country, _ in flags or [
                (parse_reporter_country(row["notification_from"]), None)
            ]:
                if country is not None and row["notification_date"]:
                    instances[country, row["notification_date"].year] += (
                        len(categories) or 1
                    )
                    alerts[country, row["notification_date"].year].add(reference)
        return [
            {
                "country": country,
                "alert_year": year,
                "num_instances": count,
                "alerts": len(alerts[country, year]),
            }
            for (country, year), count in instances.items()
        ]
