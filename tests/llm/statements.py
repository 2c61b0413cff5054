"""Run the subpackage's SQL statements with DuckDB."""

import duckdb

from larderwatch import crosscheck
from tests.llm.corpora import SCHEMAS


def run_duckdb_query(name, corpus_dir, **extra_tables):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        for table, rows in extra_tables.items():
            connection.register(table, rows)
        return (
            connection.sql(crosscheck.load_statement(name)).to_arrow_table().to_pylist()
        )
