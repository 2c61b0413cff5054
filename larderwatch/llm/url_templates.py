"""URL filtering with explicit allow/block rules and a tree of path templates learned per host.

The trees are built one level at a time, for all hosts at once:

1. Replace variable segments with wildcards: numbers and identifiers by pattern (``{n}``, ``{id}``), and any other
   segment that is rare under its parent (``*``).
2. Merge siblings and their subtrees into the sibling with the most labels (``~name``) if their bad-label rates do
   not differ significantly from its rate. This lets ``/en/ads/`` and ``/fr/ads/`` pool their label counts. Repeat
   on the remaining siblings until each has been merged or has served as a merge target.
3. Reject a final template if nearly all its labels are bad, after smoothing towards the host's bad-label rate.

Every step is an aggregation or join over counts, so even a host with a third of all URLs does not cause skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.llm.frames import (
    checkpoint,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f-])[0-9A-Fa-f]{8}[0-9A-Fa-f-]{8,56}+(?![0-9A-Za-z])"
_COUNTS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, matching paths that start with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and classifying path templates.

    Attributes:
        levels: maximum tree depth. The last level treats the remainder of a deeper path as one segment.
        min_urls: segments with fewer URLs under their parent are replaced by a wildcard.
        min_labels: minimum number of labels for a branch to be merged or rejected.
        max_z: maximum absolute z-score in a two-proportion test for siblings to count as similar.
        prior_weight: weight of the host's bad-label rate when smoothing each template, as a pseudocount of labels.
        reject_purity: smoothed bad-label rate at or above which a template is rejected.
    """

    levels: int = 8
    min_urls: int = 3
    min_labels: int = 3
    max_z: float = 1.96
    prior_weight: float = 2.0
    reject_purity: float = 0.7


DEFAULT_SETTINGS = TemplateSettings()


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host`` and the ``path`` of each ``url``. Both are empty if it has no '://'."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``. Block rules win ties."""
    matches = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(
            F.when(matches_host & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_path() -> Column:
    return F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _has_similar_bad_rate(
    left: Column, right: Column, settings: TemplateSettings
) -> Column:
    """Compare bad-label rates with a two-proportion z-test, cross-multiplied to avoid division by zero."""
    n1, n2, bad1, bad2 = (
        side[name].cast("double")
        for name in ("labelled", "bad")
        for side in (left, right)
    )
    scaled_diff = bad1 * n2 - bad2 * n1
    total_bad = bad1 + bad2
    total = n1 + n2
    is_similar = (
        scaled_diff * scaled_diff * total
        <= settings.max_z**2 * n1 * n2 * total_bad * (total - total_bad)
    )
    return is_similar & (F.least(n1, n2) >= settings.min_labels)


def _merge_similar_siblings(
    children: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the new ``name`` of each ``child`` that is merged or has the most labels among several siblings."""
    parent_key = ["host", "template"]
    child_stats = F.struct("labelled", "bad", "child")
    unmerged = children.filter(F.col("labelled") >= settings.min_labels)
    merge_rounds = []
    while not merge_rounds or not unmerged.isEmpty():
        leaders = unmerged.groupBy(*parent_key).agg(
            F.max(child_stats).alias("leader"), F.count("*").alias("siblings")
        )
        pairs = skew_safe_join(
            unmerged, leaders.filter(F.col("siblings") > 1), on=parent_key
        )
        pairs = checkpoint(pairs, "url-siblings")
        is_similar = _has_similar_bad_rate(child_stats, F.col("leader"), settings)
        merge_rounds.append(
            pairs.filter(is_similar).select(
                *parent_key, "child", F.col("leader.child").alias("leader")
            )
        )
        unmerged = pairs.filter(~is_similar).select(*children.columns)

    merged = union_all(merge_rounds).filter(F.col("child") != F.col("leader"))
    leaders = (
        merge_rounds[0].union(merged).withColumn("child", F.col("leader")).distinct()
    )
    names = merged.union(leaders).select(
        *parent_key, "child", F.concat(F.lit("~"), "leader").alias("name")
    )
    return checkpoint(names, "url-merges")


def _grow_level(shapes: DataFrame, level: int, settings: TemplateSettings) -> DataFrame:
    """Extend the ``template`` of every normalized path that has a segment at this level."""
    parent_key = ["host", "template"]
    branch_key = ["host", "template", "segment"]
    shapes = shapes.withColumn("segment", F.get("segments", level))
    segment_counts = _sum_counts(shapes.dropna(subset="segment"), *branch_key)
    child = F.when(F.col("urls") >= settings.min_urls, F.col("segment")).otherwise("*")
    segment_counts = checkpoint(
        segment_counts.withColumn("child", child), "url-branches"
    )

    merged = _merge_similar_siblings(
        _sum_counts(segment_counts, *parent_key, "child"), settings
    )
    names = skew_safe_join(
        segment_counts.select(*branch_key, "child"),
        merged,
        on=[*parent_key, "child"],
        how="left",
    )
    names = names.select(*branch_key, F.coalesce("name", "child").alias("name"))

    joined = skew_safe_join(shapes, names, on=branch_key, how="left")
    extended = joined.withColumn("template", F.concat_ws("/", "template", "name")).drop(
        "segment", "name"
    )
    return checkpoint(extended, "url-shapes")


def learn_templates(
    pages: DataFrame, settings: TemplateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``template``, its ``purity`` and a ``rejected`` flag per ``host`` and normalized path (``shape``).

    ``pages`` must have a ``url`` and an ``is_bad`` label (null if unlabelled). Duplicate rows are counted separately.
    """
    counts = (
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    shapes = (
        with_host_and_path(pages.select("url", "is_bad"))
        .groupBy("host", _normalize_path().alias("shape"))
        .agg(*counts)
    )
    segments = F.split("shape", "/", settings.levels + 1)
    shapes = checkpoint(
        shapes.withColumns({"segments": segments, "template": F.lit("")}), "url-shapes"
    )
    bad_rate = F.zeroifnull(F.try_divide(F.sum("bad"), F.sum("labelled")))
    n_segments, global_bad_rate = shapes.agg(
        F.zeroifnull(F.max(F.size("segments"))), bad_rate
    ).first()
    for level in range(1, n_segments):
        shapes = _grow_level(shapes, level, settings)

    def smooth_bad_rate(prior: Column | float) -> Column:
        return (F.col("bad") + settings.prior_weight * prior) / (
            F.col("labelled") + settings.prior_weight
        )

    host_rates = _sum_counts(shapes, "host").select(
        "host", smooth_bad_rate(global_bad_rate).alias("host_share")
    )
    purity = smooth_bad_rate(F.col("host_share"))
    is_rejected = (purity >= settings.reject_purity) & (
        F.col("labelled") >= settings.min_labels
    )
    templates = skew_safe_join(
        _sum_counts(shapes, "host", "template"), host_rates, on=["host"]
    )
    templates = templates.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("rejected")
    )
    classified = skew_safe_join(
        shapes.select("host", "shape", "template"), templates, on=["host", "template"]
    )
    return checkpoint(classified, "url-templates")


def classify_urls(
    pages: DataFrame, templates: DataFrame, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``template`` with its ``purity``, and the ``verdict``.

    The longest matching rule determines the verdict. If none matches, it is 'block' for rejected templates and
    'allow' otherwise, including for normalized paths missing from ``templates``. Null or malformed URLs are
    classified normally, using an empty host and path. Duplicate rows each get the same verdict.
    """
    shape_col = temp_column_name()
    template_col = temp_column_name()
    pages = with_struct_fields(
        with_host_and_path(pages), match_longest_rule(rules)
    ).withColumn(shape_col, _normalize_path())
    lookup = templates.select(
        "host",
        F.col("shape").alias(shape_col),
        F.struct(*templates.columns).alias(template_col),
    )
    template_verdict = F.when(F.col(template_col)["rejected"], BLOCK).otherwise(ALLOW)
    return (
        skew_safe_join(pages, lookup, on=["host", shape_col], how="left")
        .withColumns(
            {name: F.col(template_col)[name] for name in ("template", "purity")}
        )
        .withColumn("verdict", F.coalesce("verdict", template_verdict))
        .drop(shape_col, template_col)
    )
