"""Helpers for comparing query results regardless of row order."""

import math
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from larderwatch import crosscheck
from larderwatch.schemas import SCHEMAS
from larderwatch.sources.tables import get_table_path


def collect_records(data):
    """Collect a Spark DataFrame or an Arrow table into a list of dictionaries."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def run_duckdb_query(name, data_dir):
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(data_dir, table)}'"
            )
        return (
            connection.sql(crosscheck.load_statement(name)).to_arrow_table().to_pylist()
        )


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    normalized = [
        v.astimezone(timezone.utc).isoformat() if isinstance(v, datetime) else v
        for v in values
    ]
    rounded = [float(f"{v:.7g}") for v in normalized if isinstance(v, float)]
    return repr([v for v in normalized if not isinstance(v, float)]), rounded


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def select_fields(rows, *names):
    """Select the named fields from each row."""
    return [{name: row[name] for name in names} for row in rows]
