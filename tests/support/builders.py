"""Builders for test rows, listing pages and alert documents. All names, references and text are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from larderwatch.execution import create_small_dataframe
from larderwatch.schemas import SCHEMAS

DEFAULT_ALERT_DETAILS = {
    "Subject": "mould in figs",
    "Reference": "ignored",
    "DateOfCase": "1/2/2021",
    "LastUpdate": "03/02/2021",
    "NotificationType": "food - alert - market check - goods held",
    "ActionTaken": "sent back",
    "NotificationFrom": "Arland (AR)",
    "DistributionStatus": "not yet on sale",
    "Product": "figs",
    "ProductCategory": "fruit",
    "RiskDecision": "serious",
}


def make_timestamp(hours=0, microseconds=0):
    """Return a UTC timestamp at the given offset from the start of 2021."""
    return datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(
        hours=hours, microseconds=microseconds
    )


def elements(**text_by_tag):
    """Render the keyword arguments as XML elements in order, skipping None values."""
    return "".join(
        f"<{tag}>{text}</{tag}>"
        for tag, text in text_by_tag.items()
        if text is not None
    )


def make_hazard_xml(
    substance="toxin",
    category="mould",
    result="1.5",
    units="mg/kg",
    sampled="20-01-2021",
):
    return elements(
        row=elements(
            Substance=substance,
            Category=category,
            AnalyticalResult=result,
            Units=units,
            SamplingDate=sampled,
        )
    )


def make_flagged_country_xml(country="Borvia", distr="0", orig="1"):
    return elements(row=elements(Country=country, Distr=distr, Orig=orig))


def make_alert_xml(
    hazards=make_hazard_xml(), flagged=make_flagged_country_xml(), **details
):
    sections = elements(
        Details=elements(**DEFAULT_ALERT_DETAILS | details),
        Hazards=hazards,
        Flagged=flagged,
    )
    return elements(Export=elements(Notification=sections))


def make_download_row(fetch_id, reference, xml_text=make_alert_xml(), hours=None):
    fetched_at = make_timestamp(fetch_id if hours is None else hours)
    return {
        "fetch_id": fetch_id,
        "reference": reference,
        "fetched_at": fetched_at,
        "http_status": 200,
        "xml_text": xml_text,
    }


def make_listing_html(seek_date, references):
    """Build a listing page with the given seek date (day/month/year) and a link to each reference."""
    links = "".join(
        f'<a href="/case?view=1&amp;CASE_REFERENCE={reference}">open</a>'
        for reference in references
    )
    return f"<html><body>{f'<td>{seek_date}</td>' * 3}{links}</body></html>"


def make_listing_page_row(page_id, seek_date, references, crawl_id=1):
    html = make_listing_html(seek_date, references)
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "start_row": 100 * page_id - 99,
        "fetched_at": make_timestamp(),
        "html": html,
    }


def create_dataframe(spark, table, rows):
    """Create a DataFrame with the table's schema. Omitted fields are null."""
    return create_small_dataframe(spark, rows, SCHEMAS[table])


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(data_dir, **tables):
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(Path(data_dir) / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)
