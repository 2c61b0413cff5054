"""Read tables by name from a data directory containing one ``NAME.parquet`` file or directory per table.

A store location can be used in place of a data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larderwatch.schemas import PUBLISHED_TABLES, SCHEMAS, STAGED_TABLES, Alerts
from larderwatch.sources import files
from larderwatch.sources.store import Store


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return files.join(data_dir, f"{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read the named tables with their declared schemas. Store tables are all read from the same snapshot."""
    snapshot = Store(spark, data_dir).snapshot()

    def read(table: str) -> DataFrame:
        if table in snapshot:
            return snapshot.read(table)
        return spark.read.schema(SCHEMAS[table]).parquet(
            files.escape_glob(get_table_path(data_dir, table))
        )

    return [read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a single table with its declared schema."""
    return read_tables(spark, data_dir, table)[0]


def read_published_tables(spark: SparkSession, data_dir: str) -> Alerts:
    """Read the three published tables."""
    return Alerts(*read_tables(spark, data_dir, *PUBLISHED_TABLES))


def read_staging_tables(spark: SparkSession, data_dir: str) -> Alerts:
    """Read all batches of the three staging tables."""
    return Alerts(*read_tables(spark, data_dir, *STAGED_TABLES))
