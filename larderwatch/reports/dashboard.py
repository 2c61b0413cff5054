"""Views of the fact table that supply the data for each dashboard panel.

Every view first sums instances by its label columns. Ranks, shares and medians are computed over those aggregates,
whose size is bounded by the number of chart labels, rather than over individual fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larderwatch.execution import materialize, repartition_by_key
from larderwatch.operators.groups import union_all
from larderwatch.operators.joins import skew_safe_join
from larderwatch.operators.quantiles import Method, box_summary
from larderwatch.plans.lifecycle import published
from larderwatch.reports.facts import (
    alert_instances,
    are_facts_current,
    refresh_facts,
    read_facts,
    list_stored_years,
)
from larderwatch.schemas import Alerts
from larderwatch.sources.store import Overwrite, Snapshot, Store
from larderwatch.sources.tables import read_published_tables

# The fact columns that can be used as the country dimension.
DIMENSIONS = ("country", "reported_by", "origin", "distribution")
# Sentinel value that disables a filter.
ALL = "All"
# The box plot shows only countries with more instances than this.
BOX_THRESHOLD = 50
# Counting distinct alerts holds state per alert, dimension and country, which takes far more space than the input files.
SOURCE_BYTES_PER_TASK = 4 << 20

PANELS = ("country", "hazard", "year", "year_median", "box", "product")
RANKED_PANELS = ("country", "hazard")
BOX_STATISTICS = (
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
    "lower_whisker",
    "upper_whisker",
)


@dataclass(frozen=True)
class Selection:
    """The state of the dashboard's controls.

    Attributes:
        dimension: which of ``DIMENSIONS`` is shown as the country.
        years: the bounds of the year slider. The lower bound is exclusive unless ``include_first_year`` is set.
            None uses the slider's full range.
        category: the notification category to filter on, or ``ALL``.
        hazard: the hazard category to filter on, or ``ALL``.
        country: the country plotted in the yearly chart; None plots the total.
    """

    dimension: str = "country"
    years: tuple[int, int] | None = None
    category: str = ALL
    hazard: str = ALL
    country: str | None = None
    include_first_year: bool = False

    def __post_init__(self) -> None:
        if self.dimension not in DIMENSIONS:
            raise ValueError(
                f"dimension must be one of {', '.join(DIMENSIONS)}, not {self.dimension!r}"
            )

    def year_filter(self, first_year: Column) -> Column:
        """Build the ``alert_year`` predicate, using ``first_year`` as the lower bound if no range is set."""
        year = F.col("alert_year")
        lower_bound = first_year if self.years is None else F.lit(min(self.years))
        meets_lower_bound = (
            year >= lower_bound if self.include_first_year else year > lower_bound
        )
        return (
            meets_lower_bound
            if self.years is None
            else meets_lower_bound & (year <= max(self.years))
        )

    def apply(self, facts: DataFrame, first_year: Column | None = None) -> DataFrame:
        """Filter the facts to this selection and set ``country`` from the chosen dimension."""
        if first_year is None:
            first_year = facts.agg(F.min("alert_year")).scalar()
        filtered_df = facts.filter(self.year_filter(first_year))
        for column, choice in (
            ("notification_category", self.category),
            ("hazard_category", self.hazard),
        ):
            if choice != ALL:
                filtered_df = filtered_df.filter(F.col(column) == choice)
        return filtered_df.withColumn("country", F.col(self.dimension))


DEFAULT_SELECTION = Selection()


def select_instances(
    alerts: Alerts, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the selected instances from the published tables, with filters pushed down to the scans."""
    first_year = alerts.notifications.agg(F.year(F.min("notification_date"))).scalar()
    if selection.hazard != ALL:
        alerts = alerts._replace(
            hazards=alerts.hazards.filter(F.col("hazard_category") == selection.hazard)
        )
    return selection.apply(alert_instances(alerts), first_year)


def select_facts(
    snapshot: Snapshot, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Read the selected instances from a snapshot's fact table, pruning partitions outside the year range."""
    years = list_stored_years(snapshot)
    year_bounds = selection.years or years or [0]
    selected_years = (
        year
        for year in years
        if min(year_bounds) - selection.include_first_year < year <= max(year_bounds)
    )
    return selection.apply(
        read_facts(snapshot, selected_years), F.lit(min(year_bounds))
    )


def read_selection(
    spark: SparkSession, data_dir: str, selection: Selection
) -> tuple[Alerts, DataFrame]:
    """Read the published tables and the selected instances from a single snapshot of a store or data directory.

    Instances are read from the fact table if it is up to date, and otherwise computed by joining the tables.
    """
    snapshot = Store(spark, data_dir).snapshot()
    if are_facts_current(snapshot):
        return published(snapshot), select_facts(snapshot, selection)
    alerts = read_published_tables(spark, data_dir)
    return alerts, select_instances(alerts, selection)


def totals_by(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``num_instances`` by ``group_cols``. Rows with a null key are dropped because they can't be charted."""
    return (
        facts.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("num_instances").alias("num_instances"))
    )


def _unpivot_dimensions(facts: DataFrame) -> DataFrame:
    """Unpivot ``DIMENSIONS`` into ``dimension`` and ``country`` columns, dropping rows with a null country."""
    stack_args = [arg for name in DIMENSIONS for arg in (F.lit(name), F.col(name))]
    stack_expr = F.stack(F.lit(len(DIMENSIONS)), *stack_args).alias(
        "dimension", "country"
    )
    return facts.select(*facts.drop(*DIMENSIONS).columns, stack_expr).filter(
        F.col("country").isNotNull()
    )


def rank_countries(facts: DataFrame) -> DataFrame:
    """Rank countries by instance count within each dimension, and count their distinct ``alerts``."""
    repartitioned_df = repartition_by_key(facts, "reference", SOURCE_BYTES_PER_TASK)
    alert_totals = totals_by(
        _unpivot_dimensions(repartitioned_df), "reference", "dimension", "country"
    )
    country_totals = alert_totals.groupBy("dimension", "country").agg(
        F.sum("num_instances").alias("num_instances"), F.count("*").alias("alerts")
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("num_instances"), "country"
    )
    return country_totals.withColumn("place", F.row_number().over(rank_window))


def rank_hazards(facts: DataFrame) -> DataFrame:
    """Rank hazard categories by instance count, and compute each one's ``share`` of all categorized instances."""
    rank_window = Window.orderBy(F.desc("num_instances"), "hazard_category")
    total = F.sum("num_instances").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return totals_by(facts, "hazard_category").withColumns(
        {
            "share": F.col("num_instances") / total,
            "place": F.row_number().over(rank_window),
        }
    )


def trends_against_median(facts: DataFrame) -> DataFrame:
    """Sum instances by country and year, adding each year's median across countries and its overall total."""
    year_window = Window.partitionBy("alert_year")
    has_country = F.col("country").isNotNull()
    return (
        facts.groupBy("country", "alert_year")
        .agg(F.sum("num_instances").alias("num_instances"))
        .withColumns(
            {
                "year_median": F.median(
                    F.when(has_country, F.col("num_instances"))
                ).over(year_window),
                "year_total": F.sum("num_instances").over(year_window),
            }
        )
        .filter(has_country)
    )


def top_hazards(facts: DataFrame) -> DataFrame:
    """Return the most common hazard category for each product category, breaking ties by code point order."""
    product_window = Window.partitionBy("product_category")
    return (
        totals_by(facts, "product_category", "hazard_category")
        .withColumn(
            "is_top",
            F.col("num_instances") == F.max("num_instances").over(product_window),
        )
        .groupBy(F.col("product_category").alias("product"))
        .agg(
            F.min(F.when(F.col("is_top"), F.col("hazard_category"))).alias(
                "most_common_hazard"
            ),
            F.max("num_instances").alias("hazard_instances"),
            F.sum("num_instances").alias("product_instances"),
            F.count_if("is_top").cast("int").alias("tied_hazards"),
        )
    )


def alerts_with_top_hazard(facts: DataFrame) -> DataFrame:
    """Return the alerts that have their product category's most common hazard, with instance counts for that hazard."""
    join_keys = ["product_category", "hazard_category"]
    alert_totals = materialize(totals_by(facts, "reference", *join_keys), "alert-sums")
    top_hazards_df = materialize(
        top_hazards(alert_totals)
        .select("product", "most_common_hazard")
        .toDF(*join_keys),
        "top-hazards",
    )
    return skew_safe_join(
        alert_totals, top_hazards_df, on=join_keys, how="left_semi"
    ).select(*alert_totals.columns)


def country_box_statistics(
    facts: DataFrame, threshold: int = BOX_THRESHOLD, method: Method = "hazen"
) -> DataFrame:
    """Compute box plot statistics for each dimension over the per-country instance counts above ``threshold``."""
    country_totals = totals_by(
        _unpivot_dimensions(facts), "dimension", "country"
    ).filter(F.col("num_instances") > threshold)
    return box_summary(
        country_totals, "dimension", "country", "num_instances", method
    ).withColumnRenamed("size", "countries")


def filter_choices(notifications: DataFrame, hazards: DataFrame) -> DataFrame:
    """Return the options for both drop-down filters with their display order: ``ALL``, then each distinct value."""

    def build_choices(list_name: str, df: DataFrame, column: str) -> DataFrame:
        all_option = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(list_name), F.lit(ALL), F.lit(0)
        )
        return all_option.union(df.select(F.lit(list_name), column, F.lit(1))).toDF(
            "list_name", "choice", "ord"
        )

    category_choices = build_choices("category", notifications, "notification_category")
    choices = category_choices.union(
        build_choices("hazard", hazards, "hazard_category")
    ).distinct()
    return choices.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("list_name").orderBy("ord", "choice")),
    )


def find_country_spelling_variants(countries: DataFrame) -> DataFrame:
    """Find spellings that differ from the most common one only in case or surrounding spaces, with both row counts."""
    spelling_counts = (
        countries.dropna(subset="country")
        .groupBy(F.col("country").alias("spelling"))
        .count()
    )
    frequency_window = Window.partitionBy(F.lower(F.trim("spelling"))).orderBy(
        F.desc("count"), "spelling"
    )
    return spelling_counts.select(
        "spelling",
        F.col("count").alias("spelling_rows"),
        F.first("spelling").over(frequency_window).alias("usual_spelling"),
        F.first("count").over(frequency_window).alias("usual_rows"),
    ).filter(F.col("spelling") != F.col("usual_spelling"))


def build_selection_cube(facts: DataFrame) -> DataFrame:
    """Pre-aggregate instances by dimension, year and country for every filter combination, with null for ``ALL``."""
    filter_cols = ("notification_category", "hazard_category")
    group_cols = ["dimension", *filter_cols, "alert_year", "country"]
    instance_sum = F.sum("num_instances").alias("num_instances")
    # Aggregate at the finest grain first, so the four filter combinations fan out aggregates instead of fact rows.
    cube = (
        _unpivot_dimensions(facts.filter(F.col("alert_year").isNotNull()))
        .groupBy(*group_cols)
        .agg(instance_sum)
    )
    for name in filter_cols:
        cube = cube.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
        )
    return cube.groupBy(*group_cols).agg(instance_sum)


def look_up_country_totals(cube: DataFrame, selection: Selection) -> DataFrame:
    """Return instance counts per country for a selection, using only the stored cube."""
    filtered_df = cube.filter(F.col("dimension") == selection.dimension)
    for column, choice in (
        ("notification_category", selection.category),
        ("hazard_category", selection.hazard),
    ):
        filtered_df = filtered_df.filter(
            F.col(column).isNull() if choice == ALL else F.col(column) == choice
        )
    return totals_by(
        filtered_df.filter(
            selection.year_filter(cube.agg(F.min("alert_year")).scalar())
        ),
        "country",
    )


def _build_panel_frames(facts: DataFrame, country: str | None) -> dict[str, DataFrame]:
    """Build every panel as ``label``, ``detail`` and ``amount`` columns in one pass over the selected instances."""
    year_country_cols = ["alert_year", "country"]
    product_hazard_cols = ["product_category", "hazard_category"]
    totals = facts.groupingSets(
        [year_country_cols, product_hazard_cols],
        *year_country_cols,
        *product_hazard_cols,
    ).agg(F.sum("num_instances").alias("num_instances"))
    # Each grouping set has nulls in the other set's columns, so dropping null keys selects the right set.
    totals = materialize(totals, "panel-sums")

    def to_panel(
        df: DataFrame,
        label_col: str,
        amount_col: str = "num_instances",
        detail_col: str | None = None,
    ) -> DataFrame:
        return df.select(
            F.col(label_col).cast("string").alias("label"),
            (F.col(detail_col) if detail_col else F.lit(None))
            .cast("string")
            .alias("detail"),
            F.col(amount_col).cast("double").alias("amount"),
        )

    country_totals = totals_by(totals, "country")
    trend_df = totals if country is None else totals.filter(F.col("country") == country)
    medians = (
        totals.dropna(subset=year_country_cols)
        .groupBy("alert_year")
        .agg(F.median("num_instances").alias("median"))
    )
    return {
        "country": to_panel(country_totals, "country"),
        "hazard": to_panel(totals_by(totals, "hazard_category"), "hazard_category"),
        "year": to_panel(totals_by(trend_df, "alert_year"), "alert_year"),
        "year_median": to_panel(medians, "alert_year", "median"),
        "box": to_panel(
            country_totals.filter(F.col("num_instances") > BOX_THRESHOLD), "country"
        ),
        "product": to_panel(
            top_hazards(totals), "product", "hazard_instances", "most_common_hazard"
        ),
    }


def refresh_dashboard(
    data_dir: str, output: Store, selection: Selection = DEFAULT_SELECTION
) -> Snapshot:
    """Write a ``panel_NAME`` table for each panel, plus ``filter_choices`` and ``alert_years``, in one commit.

    All use the same snapshot of the store or directory at ``data_dir``, so they are consistent during concurrent loads.
    """
    alerts, instances = read_selection(output.spark, data_dir, selection)
    panels = _build_panel_frames(instances, selection.country)
    years = (
        alerts.notifications.select(F.year("notification_date").alias("alert_year"))
        .dropna()
        .distinct()
    )
    return (
        output.snapshot()
        .write(
            *(Overwrite(f"panel_{name}", df) for name, df in panels.items()),
            Overwrite(
                "filter_choices", filter_choices(alerts.notifications, alerts.hazards)
            ),
            Overwrite("alert_years", years),
        )
        .commit("refresh dashboard")
    )


def read_panels(snapshot: Snapshot) -> DataFrame:
    """Union the stored panel tables, tagging each row with its ``panel`` name."""
    return union_all(
        snapshot.read(f"panel_{name}").select(F.lit(name).alias("panel"), "*")
        for name in PANELS
    )


def drill_down(store: Store, selection: Selection) -> DataFrame:
    """Return all panels for a selection, including country and hazard ranks, box plot statistics and outliers.

    Reads from the fact table, refreshing it first if it is stale.
    """
    panels = _build_panel_frames(
        select_facts(refresh_facts(store.snapshot()), selection), selection.country
    )
    box_stats = box_summary(
        panels["box"].withColumn("panel", F.lit("box")), "panel", "label", "amount"
    )
    box_stats = materialize(box_stats, "box-summary")
    outliers = box_stats.select(
        F.explode("outliers").alias("label"), F.lit("outlier").alias("detail")
    )
    panels["box"] = panels["box"].drop("detail").join(outliers, "label", "left")
    panels["box_summary"] = box_stats.unpivot(
        [F.lit(None).alias("detail")], list(BOX_STATISTICS), "label", "amount"
    )

    combined_df = union_all(
        panels[name].select(F.lit(name).alias("panel"), "label", "detail", "amount")
        for name in panels
    )
    rank = F.row_number().over(
        Window.partitionBy("panel").orderBy(F.desc("amount"), "label")
    )
    return combined_df.withColumn(
        "place", F.when(F.col("panel").isin(*RANKED_PANELS), rank)
    )
