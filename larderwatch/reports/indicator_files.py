"""Load external GDP and youth tobacco data from CSV files into typed tables."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import run_concurrently, materialize
from larderwatch.functions.conversions import (
    finite_number,
    parse_four_digit_year,
    nan_to_null,
)
from larderwatch.sources.landing import CORRUPT_RECORD_COLUMN, read_csv_as_text
from larderwatch.sources.store import Overwrite, Snapshot, Store

REJECTED_ROWS_TABLE = "refused_indicator_rows"


class _IndicatorColumns(NamedTuple):
    """Names of the country, year and value columns in an indicator table."""

    country: str
    year: str
    value: str


_INDICATOR_COLUMNS = {
    "country_gdp": _IndicatorColumns("country_name", "gdp_year", "gdp_value"),
    "youth_tobacco": _IndicatorColumns("country", "survey_year", "data_value"),
}


def _build_column_casts(table: str) -> dict[str, Column]:
    if table == "country_gdp":
        return {
            "gdp_year": parse_four_digit_year(F.col("gdp_year")),
            "gdp_value": finite_number(F.col("gdp_value")),
        }
    return {
        "survey_year": F.col("survey_year").try_cast("int"),
        "data_value": nan_to_null(F.col("data_value").try_cast("double")),
        "sample_size": F.col("sample_size").try_cast("int"),
    }


def _split_valid_and_rejected(
    table: str, raw_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV rows into typed valid rows and rejected rows with their rejection reason and raw values."""
    columns = _INDICATOR_COLUMNS[table]
    casts = _build_column_casts(table)
    country = F.coalesce(columns.country, F.lit(""))
    reason = (
        F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "bad_line")
        .when(country == "", "no_country")
        .when(casts[columns.year].isNull(), "bad_year")
        .when(casts[columns.value].isNull(), "bad_value")
    )
    rejected_df = raw_df.filter(reason.isNotNull()).select(
        F.lit(table).alias("table_name"),
        country.alias("country"),
        reason.alias("verdict"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("raw_values"),
    )
    return (
        raw_df.filter(reason.isNull()).withColumns(casts).drop(CORRUPT_RECORD_COLUMN),
        rejected_df,
    )


def load_indicator_files(
    store: Store, gdp_dir: str, tobacco_dir: str, multi_line: bool = False
) -> Snapshot:
    """Overwrite the ``country_gdp``, ``youth_tobacco`` and ``refused_indicator_rows`` tables in one commit.

    Each file is parsed once, in parallel splits unless ``multi_line`` is set to allow line breaks within fields.
    """

    def parse_csv(table: str, csv_dir: str) -> tuple[DataFrame, DataFrame]:
        return _split_valid_and_rejected(
            table,
            materialize(
                read_csv_as_text(store.spark, csv_dir, table, multi_line), "csv"
            ),
        )

    source_dirs = {"country_gdp": gdp_dir, "youth_tobacco": tobacco_dir}
    results = dict(
        zip(
            source_dirs,
            run_concurrently(
                store.spark,
                [partial(parse_csv, *source) for source in source_dirs.items()],
            ),
        )
    )
    writes = [Overwrite(table, valid_df) for table, (valid_df, _) in results.items()]
    writes.append(
        Overwrite(
            REJECTED_ROWS_TABLE,
            reduce(
                DataFrame.union, [rejected_df for _, rejected_df in results.values()]
            ),
        )
    )
    return (
        store.snapshot()
        .write(*writes)
        .commit("load indicator files", audit=[write.table for write in writes])
    )


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Count rows by table, country and ``verdict``, adding the year range and mean value for 'loaded' rows."""
    loaded_dfs = [
        snapshot.read(table).select(
            F.lit(table).alias("table_name"),
            F.lit("loaded").alias("verdict"),
            *(
                F.col(column).alias(alias)
                for alias, column in columns._asdict().items()
            ),
        )
        for table, columns in _INDICATOR_COLUMNS.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*loaded_dfs, snapshot.read(REJECTED_ROWS_TABLE)],
    )
    return combined_df.groupBy("table_name", "country", "verdict").agg(
        F.count("*").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("value").alias("mean_value"),
    )
