"""Profile raw data before loading to detect schema drift, data loss during cleaning and gaps in crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.functions.alert_xml import parse_alert_sections
from larderwatch.ingest.documents import (
    DETAIL_TAGS,
    ROW_TAGS,
    TEXT_TAGS,
    TYPE_FIELDS,
    TYPE_TAG,
    rejection_reason,
)
from larderwatch.ingest.listing import seek_date
from larderwatch.schemas import ROWS_PER_PAGE, get_length_limits


def profile_tags(downloads: DataFrame) -> DataFrame:
    """Profile each detail tag in well-formed documents: counts, maximum length, and first and last seen times."""
    parsed = downloads.select(
        "fetched_at",
        parse_alert_sections(F.col("xml_text"), None, {}).alias("sections"),
    )
    tags = parsed.select(
        "fetched_at", F.explode("sections.Details").alias("tag_name", "text")
    )
    return tags.groupBy("tag_name").agg(
        F.count("*").alias("document_count"),
        F.count_if(F.col("text") == "").alias("empty_count"),
        F.max(F.length("text")).alias("longest"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )


def _loss_conditions(details: Column, flagged: Column) -> dict[tuple[str, str], Column]:
    """Map each (loss type, affected column) pair to the condition that detects it in a document."""
    limits = get_length_limits("staged_notifications")
    type_text = details[TYPE_TAG]
    countries = F.filter(flagged, lambda row: row["Country"].isNotNull())
    return {
        **{
            ("head_dropped", name): F.length(details[tag]) > limits[name]
            for name, tag in TEXT_TAGS.items()
        },
        ("word_split", "notification_type"): type_text.rlike(r"\p{L}-\p{L}"),
        ("pieces_dropped", "notification_type"): F.regexp_count(type_text, F.lit("-"))
        >= len(TYPE_FIELDS),
        ("distribution_hidden", "flag_type"): F.exists(
            countries, lambda row: (row["Orig"] == "1") & (row["Distr"] == "1")
        ),
        ("role_assumed", "flag_type"): F.exists(
            countries, lambda row: (row["Orig"] != "1") & (row["Distr"] != "1")
        ),
    }


def cleaning_losses(downloads: DataFrame) -> DataFrame:
    """Report silent data loss during cleaning, with one row per valid download, loss type and column.

    ``loss`` is 'head_dropped' for a truncated field, 'word_split' for a hyphenated word in the notification type,
    'pieces_dropped' for a type with more than four parts, 'distribution_hidden' for a country flagged with both
    roles (treated as origin only), and 'role_assumed' for a country with neither (treated as distribution).
    """
    xml_text = F.col("xml_text")
    sections = F.col("sections")
    parsed = downloads.withColumn(
        "sections",
        parse_alert_sections(xml_text, DETAIL_TAGS, {"Flagged": ROW_TAGS["Flagged"]}),
    )
    losses = [
        F.when(
            condition,
            F.struct(
                F.lit(loss_type).alias("loss"), F.lit(column_name).alias("column_name")
            ),
        )
        for (loss_type, column_name), condition in _loss_conditions(
            sections["Details"], sections["Flagged"]
        ).items()
    ]
    return parsed.filter(rejection_reason(xml_text, sections).isNull()).select(
        "fetch_id",
        F.upper("reference").alias("reference"),
        F.inline(F.array_compact(F.array(*losses))),
    )


def crawl_health(pages: DataFrame) -> DataFrame:
    """Summarize each crawl: total, failed and duplicate page counts, and the date range covered.

    ``holes`` counts the page positions between the first and last page that have no usable page. Alerts
    listed on those pages are not loaded unless another crawl includes them.
    """
    indexed_pages = pages.select(
        "crawl_id",
        "fetched_at",
        F.expr(f"start_row DIV {ROWS_PER_PAGE}").alias("place"),
        F.isnull("html").alias("is_missing"),
        seek_date(F.col("html")).alias("seek_date"),
    )
    position_stats = indexed_pages.groupBy("crawl_id", "place").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count("*").alias("pages"),
        F.count_if("is_missing").alias("not_fetched"),
        F.count("seek_date").alias("usable"),
        F.min("seek_date").alias("oldest"),
        F.max("seek_date").alias("newest"),
    )
    return position_stats.groupBy("crawl_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.sum("pages").alias("pages"),
        F.sum("not_fetched").alias("not_fetched"),
        F.sum(F.col("pages") - F.col("not_fetched") - F.col("usable")).alias(
            "too_few_dates"
        ),
        F.sum(F.col("pages") - 1).alias("repeated"),
        (F.max("place") - F.min("place") + 1 - F.count_if(F.col("usable") > 0)).alias(
            "holes"
        ),
        F.min("oldest").alias("oldest_seek_date"),
        F.max("newest").alias("newest_seek_date"),
    )
