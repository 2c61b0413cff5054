"""Parse and validate alert documents, extracting cleaned notification fields and child rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.alert_xml import parse_alert_sections
from larderwatch.functions.text import KeepSide, truncate_text, strip_white_space
from larderwatch.operators.groups import top_per_key
from larderwatch.schemas import (
    COUNTRY_FIELDS,
    DISTRIBUTION,
    HAZARD_FIELDS,
    NOTIFICATION_FIELDS,
    ORIGIN,
    OTHER,
    get_length_limits,
)

# Mappings from output column name to source XML tag.
TEXT_TAGS = {
    "subject": "Subject",
    "action_taken": "ActionTaken",
    "notification_from": "NotificationFrom",
    "distribution_status": "DistributionStatus",
    "product": "Product",
    "product_category": "ProductCategory",
    "risk_decision": "RiskDecision",
}
DATE_TAGS = {"notification_date": "DateOfCase", "last_update": "LastUpdate"}
TYPE_TAG = "NotificationType"
DETAIL_TAGS = (TYPE_TAG, *TEXT_TAGS.values(), *DATE_TAGS.values())
TYPE_FIELDS = (
    "notification_type",
    "notification_category",
    "notification_source",
    "notification_status",
)
ROW_TAGS = {
    "Hazards": ("Substance", "Category", "AnalyticalResult", "Units", "SamplingDate"),
    "Flagged": ("Country", "Distr", "Orig"),
}

CHILD_SECTIONS = {"hazards": "Hazards", "countries": "Flagged"}
CHILD_FIELDS = {"hazards": HAZARD_FIELDS, "countries": COUNTRY_FIELDS}

# Sort key that orders downloads from oldest to newest.
DOWNLOAD_ORDER = ("fetched_at", "fetch_id")


def rejection_reason(xml_text: Column, sections: Column) -> Column:
    """Return a download's rejection reason from its raw XML and parsed sections, or null if it is valid."""
    details = sections["Details"]
    has_required_tags = reduce(
        and_, [details[tag].isNotNull() for tag in (TYPE_TAG, *TEXT_TAGS.values())]
    )
    return (
        F.when(xml_text.isNull(), "not_fetched")
        .when(sections.isNull(), "malformed")
        .when(~has_required_tags, "missing_tag")
        .when(details[TYPE_TAG] == "", "empty_type")
    )


def _notification_fields(details: Column, keep: KeepSide) -> list[Column]:
    limits = get_length_limits("staged_notifications")
    type_parts = F.split(details[TYPE_TAG], "-", len(TYPE_FIELDS) + 1)
    fields = {
        **{
            name: truncate_text(details[tag], limits[name], keep)
            for name, tag in TEXT_TAGS.items()
        },
        **{name: details[tag] for name, tag in DATE_TAGS.items()},
        **{
            name: strip_white_space(F.get(type_parts, index))
            for index, name in enumerate(TYPE_FIELDS)
        },
    }
    return [
        F.coalesce(fields[name], F.lit("")).alias(name) for name in NOTIFICATION_FIELDS
    ]


def _hazard_struct(row: Column) -> Column:
    return F.struct(
        *(row[tag].alias(name) for name, tag in zip(HAZARD_FIELDS, ROW_TAGS["Hazards"]))
    )


def _flagged_country_struct(row: Column) -> Column:
    role = (
        F.when(row["Orig"] == "1", ORIGIN)
        .when(row["Distr"] == "1", DISTRIBUTION)
        .otherwise(OTHER)
    )
    has_both_flags = row["Orig"].isNotNull() & row["Distr"].isNotNull()
    return F.struct(
        row["Country"].alias("country"), F.when(has_both_flags, role).alias("flag_type")
    )


def parse_documents(
    documents: DataFrame,
    children: Sequence[str] = tuple(CHILD_SECTIONS),
    keep: KeepSide = "tail",
    further_reason: Column | None = None,
) -> DataFrame:
    """Parse each download once into a single nested row.

    Each row has ``fetch_id``, the uppercased ``reference``, ``fetched_at``, the notification fields as strings,
    and an array for each of ``children`` ("hazards", "countries"). Rejected downloads have a ``reason`` and
    retain their ``xml_text``; both are null otherwise. ``keep`` selects which side of a detail field to keep
    when truncating. ``further_reason`` is an additional rejection rule evaluated on the parsed fields.
    """
    xml_text = F.col("xml_text")
    sections = F.col("sections")
    row_sections = {
        CHILD_SECTIONS[kind]: ROW_TAGS[CHILD_SECTIONS[kind]] for kind in children
    }
    struct_builders = {"hazards": _hazard_struct, "countries": _flagged_country_struct}
    parsed = documents.withColumn(
        "sections", parse_alert_sections(xml_text, DETAIL_TAGS, row_sections)
    )
    cleaned = parsed.select(
        "fetch_id",
        F.upper("reference").alias("reference"),
        "fetched_at",
        rejection_reason(xml_text, sections).alias("reason"),
        xml_text,
        *_notification_fields(sections["Details"], keep),
        *(
            F.transform(sections[CHILD_SECTIONS[kind]], struct_builders[kind]).alias(
                kind
            )
            for kind in children
        ),
    )
    if further_reason is not None:
        cleaned = cleaned.withColumn("reason", F.coalesce("reason", further_reason))
    return cleaned.withColumn("xml_text", F.when(F.col("reason").isNotNull(), xml_text))


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "xml_text")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the downloads that failed validation, with their rejection reason and raw XML."""
    return parsed.filter(F.col("reason").isNotNull()).drop(
        *NOTIFICATION_FIELDS, *CHILD_SECTIONS
    )


def latest_per_reference(documents: DataFrame) -> DataFrame:
    """Return the latest download for each reference."""
    return top_per_key(documents, ["reference"], DOWNLOAD_ORDER)


def latest_and_rejected(parsed: DataFrame) -> DataFrame:
    """Return the latest valid download for each reference and all rejected downloads, in a single pass."""
    keyed = parsed.withColumn(
        "rejected_id", F.when(F.col("reason").isNotNull(), F.col("fetch_id"))
    )
    return top_per_key(keyed, ["reference", "rejected_id"], DOWNLOAD_ORDER).drop(
        "rejected_id"
    )


def explode_child_rows(
    documents: DataFrame,
    kind: str,
    parent_cols: Sequence[str] = ("fetch_id", "reference"),
) -> DataFrame:
    """Explode the "hazards" or "countries" array of accepted documents, adding a 1-based ``row_no``.

    ``complete`` is false when a row element is missing a child tag. Incomplete rows still count in the
    numbering, and their values never shift into adjacent rows.
    """
    fields = {name: F.col("row")[name] for name in CHILD_FIELDS[kind]}
    return documents.select(
        *parent_cols, F.posexplode(kind).alias("place", "row")
    ).select(
        *parent_cols,
        (F.col("place") + 1).alias("row_no"),
        *(value.alias(name) for name, value in fields.items()),
        reduce(and_, [value.isNotNull() for value in fields.values()]).alias(
            "complete"
        ),
    )
