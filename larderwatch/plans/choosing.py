"""Select a job's inputs: listing pages by date, the references on those pages, and one document per reference.

The store indexes each landed file, keeping the date and links of every page and the latest valid document for
every reference. HTML and XML are therefore parsed once, by the first job to see the file, and the cost of a load
scales with the new files and listed references rather than the full download history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderwatch.execution import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    ensure_parallelism,
)
from larderwatch.ingest import listing
from larderwatch.ingest.documents import (
    filter_accepted,
    latest_and_rejected,
    latest_per_reference,
    parse_documents,
    rejected,
)
from larderwatch.operators.groups import count_by
from larderwatch.plans import staging
from larderwatch.schemas import BIGINT, LANDED_TABLES, SCHEMAS, TEXT, schema
from larderwatch.sources import files
from larderwatch.sources.partitions import (
    REFERENCE_PARTITION_EXPR,
    collect_partition_names,
)
from larderwatch.sources.store import Append, Overwrite, Snapshot, Write
from larderwatch.sources.tables import get_table_path

INDEXED_PAGES = "indexed_pages"
INDEXED_DOCUMENTS = "indexed_documents"
# Manifest tables listing the source files of the two indexes above.
INDEXED_FILES = {table: f"indexed_files_of_{table}" for table in LANDED_TABLES}

_FILE_SCHEMA = schema(path=TEXT, length=BIGINT, modified_micros=BIGINT)


@dataclass(frozen=True)
class PageIndex:
    """An index of listing pages' dates and ``references``, for cheap page selection."""

    entries: DataFrame

    @classmethod
    def of(cls, pages: DataFrame) -> PageIndex:
        """Build the index, parsing each page's HTML once."""
        references = F.array_distinct(listing.linked_references(F.col("html"))).alias(
            "references"
        )
        return cls(
            materialize(
                listing.build_page_index(ensure_parallelism(pages), references), "pages"
            )
        )

    def unusable(self) -> DataFrame:
        """Return the pages that can't be dated, each with its rejection reason."""
        return listing.unusable_pages(self.entries)

    def take(self, windows: Sequence[listing.DateWindow]) -> DataFrame:
        """Return the pages to load for each date window."""
        return listing.pages_in_windows(self.entries, windows)


def explode_references(pages: DataFrame) -> DataFrame:
    """Return one row per page and linked ``reference``."""
    return pages.withColumn("reference", F.explode("references")).drop("references")


class _UnindexedFiles:
    """Landing table files that the store hasn't indexed, identified by path, length and modification time.

    Landing tables should be append-only. A modified or deleted file invalidates the index, so all files count as new.
    """

    def __init__(self, snapshot: Snapshot, landing: str, table: str):
        spark = snapshot.spark
        self._table = INDEXED_FILES[table]
        landed_files = spark.read.load(
            files.escape_glob(get_table_path(landing, table)),
            "binaryFile",
            recursiveFileLookup=True,
        )
        landed_files = landed_files.select(
            "path", "length", F.unix_micros("modificationTime")
        ).toDF(*_FILE_SCHEMA.names)
        self.extends_index = self._table in snapshot
        if self.extends_index:
            file_counts = count_by(
                _FILE_SCHEMA.names,
                {"listed": landed_files, "indexed": snapshot.read(self._table)},
            )
            changed_files = file_counts.filter(
                F.col("listed") != F.col("indexed")
            ).collect()
            self.extends_index = not any(file.indexed for file in changed_files)
        self.files = [
            file.asDict()
            for file in (
                changed_files if self.extends_index else landed_files.collect()
            )
        ]
        self.rows = spark.read.schema(SCHEMAS[table]).parquet(
            *(files.escape_glob(file["path"]) for file in self.files)
        )

    def writes(
        self, index_table: str, entries: DataFrame, partition_by: str | None = None
    ) -> list[Write]:
        """Return the writes that record these files in the manifest and their ``entries`` in ``index_table``."""
        if self.extends_index and not self.files:
            return []
        write_cls = Append if self.extends_index else Overwrite
        manifest = create_small_dataframe(
            entries.sparkSession, self.files, _FILE_SCHEMA
        ).coalesce(1)
        return [
            write_cls(self._table, manifest),
            write_cls(index_table, entries, partition_by=partition_by),
        ]


class LandingIndex:
    """A store's index of a landing directory, plus newly landed files. Nothing is persisted until a job commits."""

    def __init__(self, snapshot: Snapshot, landing: str):
        self._snapshot = snapshot

        def index_new_pages() -> None:
            self._page_files = _UnindexedFiles(snapshot, landing, "listing_pages")
            self._new_pages = PageIndex.of(self._page_files.rows)

        def index_new_documents() -> None:
            self._download_files = _UnindexedFiles(snapshot, landing, "alert_documents")
            parsed_df = parse_documents(ensure_parallelism(self._download_files.rows))
            self._new_documents = materialize(
                latest_and_rejected(parsed_df), "documents"
            )

        run_concurrently(snapshot.spark, [index_new_pages, index_new_documents])

    @property
    def has_arrivals(self) -> bool:
        """Whether the landing directory differs from the stored index."""
        return any(
            unindexed.files or not unindexed.extends_index
            for unindexed in (self._page_files, self._download_files)
        )

    @property
    def pages(self) -> PageIndex:
        """The index of all landed pages."""
        if not self._page_files.extends_index:
            return self._new_pages
        return PageIndex(
            self._new_pages.entries.union(self._snapshot.read(INDEXED_PAGES))
        )

    def newest_documents(self, references: DataFrame) -> DataFrame:
        """Return the latest valid parsed document, if any, for each ``reference`` in ``references``."""
        new_documents = filter_accepted(self._new_documents)
        if not self._download_files.extends_index:
            return new_documents.join(references, "reference", "left_semi")
        indexed_documents = self._snapshot.read(
            INDEXED_DOCUMENTS,
            collect_partition_names(references, REFERENCE_PARTITION_EXPR),
        )
        return latest_per_reference(
            new_documents.union(indexed_documents).join(
                references, "reference", "left_semi"
            )
        )

    def writes(self, batch_id: int) -> list[Write]:
        """Return the writes that update the stored index and quarantine new invalid records under ``batch_id``."""
        rejected_dfs = self._new_pages.unusable(), rejected(self._new_documents)
        return [
            *self._page_files.writes(INDEXED_PAGES, self._new_pages.entries),
            *self._download_files.writes(
                INDEXED_DOCUMENTS,
                filter_accepted(self._new_documents),
                REFERENCE_PARTITION_EXPR,
            ),
            *staging.build_quarantine_writes(self._snapshot, batch_id, *rejected_dfs),
        ]
