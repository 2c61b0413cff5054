"""Declared schemas, keys and length limits of the landed, staged, published and indicator tables."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


class Alerts(NamedTuple):
    """Staged or published alerts in relational form: one parent table and two child tables."""

    notifications: DataFrame
    hazards: DataFrame
    countries: DataFrame


LANDED_TABLES = ("listing_pages", "alert_documents")
# Table names, in the same order as the Alerts fields.
STAGED_TABLES = ("staged_notifications", "staged_hazards", "staged_countries")
PUBLISHED_TABLES = ("notifications", "notification_hazards", "notification_countries")
ALERT_TABLES = STAGED_TABLES + PUBLISHED_TABLES

PRIMARY_KEYS = {
    "notifications": "reference",
    "notification_hazards": "hazard_id",
    "notification_countries": "flag_id",
}

NOTIFICATION_FIELDS = (
    "subject",
    "notification_date",
    "last_update",
    "notification_type",
    "notification_category",
    "notification_source",
    "notification_status",
    "action_taken",
    "notification_from",
    "distribution_status",
    "product",
    "product_category",
    "risk_decision",
)
HAZARD_FIELDS = (
    "substance",
    "hazard_category",
    "analytical_result",
    "units",
    "sampling_date",
)
COUNTRY_FIELDS = ("country", "flag_type")

# Sentinel value that legacy loads stored for a blank date.
PLACEHOLDER_DATE = date(1900, 1, 1)

# Number of entries on a full listing page.
ROWS_PER_PAGE = 100

# Values of flag_type. Publishing maps OTHER to DISTRIBUTION.
ORIGIN, DISTRIBUTION, OTHER = 0, 1, 2


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_NOTIFICATION_COLUMN_TYPES = dict.fromkeys(("reference", *NOTIFICATION_FIELDS), TEXT)
_HAZARD_COLUMN_TYPES = dict.fromkeys(("reference", *HAZARD_FIELDS), TEXT)
_COUNTRY_COLUMN_TYPES = {"reference": TEXT, "country": TEXT, "flag_type": INT}

SCHEMAS = {
    "listing_pages": schema(
        page_id=BIGINT,
        crawl_id=BIGINT,
        start_row=BIGINT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        html=TEXT,
    ),
    "alert_documents": schema(
        fetch_id=BIGINT,
        reference=TEXT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        xml_text=TEXT,
    ),
    "staged_notifications": schema(
        stage_id=BIGINT, batch_id=BIGINT, **_NOTIFICATION_COLUMN_TYPES
    ),
    "staged_hazards": schema(batch_id=BIGINT, **_HAZARD_COLUMN_TYPES),
    "staged_countries": schema(batch_id=BIGINT, **_COUNTRY_COLUMN_TYPES),
    "notifications": schema(
        **_NOTIFICATION_COLUMN_TYPES | {"notification_date": DATE, "last_update": DATE}
    ),
    "notification_hazards": schema(
        hazard_id=BIGINT, **_HAZARD_COLUMN_TYPES | {"sampling_date": DATE}
    ),
    "notification_countries": schema(flag_id=BIGINT, **_COUNTRY_COLUMN_TYPES),
    "country_gdp": schema(
        country_name=TEXT, country_code=TEXT, gdp_year=TEXT, gdp_value=TEXT
    ),
    "youth_tobacco": schema(
        survey_year=INT,
        country=TEXT,
        survey_site=TEXT,
        sex=TEXT,
        indicator_name=TEXT,
        data_value=DOUBLE,
        sample_size=INT,
    ),
}

# Maximum string lengths in code points: the default, then per-column and per-table overrides.
DEFAULT_LENGTH_LIMIT = 255
_COLUMN_LENGTH_LIMITS = {
    "reference": 100,
    "subject": 500,
    "notification_date": 100,
    "last_update": 100,
    "distribution_status": 1000,
    "sampling_date": 10,
}
_TABLE_LENGTH_OVERRIDES = {"staged_countries": {"reference": 255}}


def get_length_limits(table: str) -> dict[str, int]:
    """Return the maximum length of each string column in a staged or published table."""
    limits = _COLUMN_LENGTH_LIMITS | _TABLE_LENGTH_OVERRIDES.get(table, {})
    string_columns = [field.name for field in SCHEMAS[table] if field.dataType == TEXT]
    return {name: limits.get(name, DEFAULT_LENGTH_LIMIT) for name in string_columns}
