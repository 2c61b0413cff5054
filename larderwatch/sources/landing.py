"""Landing zone I/O: read files from upstream systems, and write tables in the same formats for replay."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.schemas import SCHEMAS, TEXT, schema

CORRUPT_RECORD_COLUMN = "bad_line"
# RFC 4180: quotes inside a quoted field are doubled, and leading and trailing spaces are part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default JSON timestamp format drops microseconds, which are needed to order an alert's downloads.
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files aren't splittable, so keep them small.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 10_000}


def read_json_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read JSON Lines files with the table's declared schema. Malformed records fail the job to avoid silent data loss."""
    return spark.read.schema(SCHEMAS[table]).json(
        folder, mode="FAILFAST", recursiveFileLookup=True
    )


def write_json_lines(rows: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write JSON Lines files with explicit nulls, optionally gzipped. The folder must not already exist."""
    writer = rows.write.options(**_GZIP_WRITE_OPTIONS) if compressed else rows.write
    writer.json(folder, timestampFormat=_JSON_TIMESTAMP_FORMAT, ignoreNullFields=False)


def read_csv_as_text(
    spark: SparkSession, folder: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files as string columns to preserve invalid values. Headers must match the table's columns.

    Records with too many or too few fields are also kept verbatim in ``CORRUPT_RECORD_COLUMN``. Spark detects them
    only if all columns are read. ``multi_line`` allows line breaks in fields, but each file is then read by one task.
    """
    read_schema = schema(
        **dict.fromkeys([*SCHEMAS[table].fieldNames(), CORRUPT_RECORD_COLUMN], TEXT)
    )
    reader = spark.read.schema(read_schema).options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return reader.csv(folder, multiLine=multi_line)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers. The folder must not already exist."""
    rows.write.options(**_CSV_OPTIONS, quoteAll=True).csv(folder)


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source over a table's Parquet landing folder, with an optional file limit per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the folder as a stream with the table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "recursiveFileLookup", True
        )
        # By default Spark ignores files over a week older than the newest one, which would drop late-arriving files.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def replay_as_stream(
    rows: DataFrame, folder: str, batches: int = 3
) -> ParquetStreamSource:
    """Write a table as a streaming source of roughly ``batches`` micro-batches, in no particular time order.

    Rows are bucketed by a hash of the first column at write time, which avoids a shuffle.
    """
    bucket = F.pmod(F.xxhash64(rows.columns[0]), F.lit(batches))
    rows.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(folder)
    input_files = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder, recursiveFileLookup=True)
        .inputFiles()
    )
    return ParquetStreamSource(folder, max(1, math.ceil(len(input_files) / batches)))
