"""HTTP client for the alert portal, with downloads distributed across executors."""

from __future__ import annotations

import codecs
import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larderwatch.execution import materialize
from larderwatch.schemas import INT, ROWS_PER_PAGE, TEXT, TIMESTAMP, schema

# A failed request has a ``cause`` ('timeout', 'http_error', 'unreachable' or 'undecodable') and
# an ``error`` message.
_RESPONSE_SCHEMA = schema(
    fetched_at=TIMESTAMP, http_status=INT, body=TEXT, cause=TEXT, error=TEXT
)
_MAX_BUFFERED_RESPONSES = 256
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_DECLARED_ENCODING_PATTERN = re.compile(
    rb"""(?:\A\s*<\?xml[^>]*?encoding|<meta[^>]*?charset)\s*=\s*["']?([\w.:-]+)""", re.I
)
_ENCODING_SNIFF_BYTES = 1024


@dataclass(frozen=True)
class PortalConfig:
    """A portal's endpoints and its pagination, retry and concurrency settings.

    Attributes:
        listing_url: URL template for a listing page, with ``{start_row}`` for the offset of its first entry and, if
            the portal has several lists, ``{list}`` for the list name.
        document_url: URL template for an alert's XML, with ``{reference}`` for the alert reference.
        lists: names of the portal's lists.
        end_of_list: regular expression matching a page past the last entry. This is the only end-of-list signal.
        page_rows: number of entries per listing page.
        timeout: request timeout in seconds.
        retry_pauses: delay in seconds before each retry. Requests are retried on no response or a server error.
        connections: maximum number of concurrent requests across the cluster.
        open_url: replacement for ``urlopen`` on the executors, for example to add headers or use a proxy.
    """

    listing_url: str
    document_url: str
    lists: Sequence[str] = ("alerts",)
    end_of_list: str = r"(?i)\bno (?:more )?(?:alerts|entries|notifications|results)\b"
    page_rows: int = ROWS_PER_PAGE
    timeout: float = 10
    retry_pauses: Sequence[float] = (1, 4)
    connections: int = 8
    open_url: Callable = urlopen

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        """Download the page for each ``list`` and ``start_row``, adding ``url``, ``html`` and response metadata."""
        return self._fetch(
            requests, build_url(self.listing_url, "list", "start_row")
        ).withColumnRenamed("body", "html")

    def fetch_documents(self, requests: DataFrame) -> DataFrame:
        """Download the document for each ``reference``, adding ``url``, ``xml_text`` and response metadata."""
        return self._fetch(
            requests, build_url(self.document_url, "reference")
        ).withColumnRenamed("body", "xml_text")

    def _fetch(self, requests: DataFrame, url: Column) -> DataFrame:
        """Fetch each URL, recording failures and timeouts as rows. Responses are materialized to avoid refetching."""
        open_url = self.open_url
        timeout = self.timeout
        retry_delays = self.retry_pauses
        response_schema = to_arrow_schema(_RESPONSE_SCHEMA)

        # Nested functions are pickled by value, so executors don't need this package installed.
        def decode_body(body: bytes, charset: str | None) -> str:
            bom_encodings = [
                encoding
                for bom, encoding in _BYTE_ORDER_MARKS.items()
                if body.startswith(bom)
            ]
            declared_encodings = [
                name.decode()
                for name in _DECLARED_ENCODING_PATTERN.findall(
                    body[:_ENCODING_SNIFF_BYTES]
                )
            ]
            return body.decode(
                next(
                    filter(
                        None, [*bom_encodings, charset, *declared_encodings, "utf-8"]
                    )
                )
            )

        def fetch_once(request_url: str) -> dict:
            try:
                with open_url(request_url, timeout=timeout) as response:
                    status = response.status
                    body = response.read()
                    charset = response.headers.get_content_charset()
            except HTTPError as exc:
                return {
                    "http_status": exc.code,
                    "cause": "http_error",
                    "error": str(exc),
                }
            except (OSError, HTTPException) as exc:
                timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
                return {
                    "http_status": None,
                    "cause": "timeout" if timed_out else "unreachable",
                    "error": repr(exc),
                }
            if status not in (HTTPStatus.OK, None):
                return {
                    "http_status": status,
                    "cause": "http_error",
                    "error": f"HTTP status {status}",
                }
            try:
                return {
                    "http_status": HTTPStatus.OK,
                    "body": decode_body(body, charset),
                }
            except (UnicodeError, LookupError) as exc:
                return {
                    "http_status": HTTPStatus.OK,
                    "cause": "undecodable",
                    "error": str(exc),
                }

        def fetch_with_retries(request_url: str) -> dict:
            response = fetch_once(request_url)
            for delay in retry_delays:
                if (
                    response["http_status"] or HTTPStatus.GATEWAY_TIMEOUT
                ) >= HTTPStatus.INTERNAL_SERVER_ERROR:
                    time.sleep(delay)
                    response = fetch_once(request_url)
            return {"fetched_at": datetime.now(timezone.utc), **response}

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                    request_batch = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                    response_batch = pa.RecordBatch.from_pylist(
                        list(map(fetch_with_retries, request_batch["url"].to_pylist())),
                        response_schema,
                    )
                    yield pa.record_batch(
                        request_batch.columns + response_batch.columns,
                        request_batch.column_names + response_batch.column_names,
                    )

        urls_df = (
            requests.withColumn("url", url)
            .repartition(self.connections, "url")
            .sortWithinPartitions("url")
        )
        return materialize(
            urls_df.mapInArrow(
                fetch_batches, StructType([*urls_df.schema, *_RESPONSE_SCHEMA])
            ),
            "responses",
        )


def build_url(template: str, *columns: str) -> Column:
    """Build a URL by replacing each ``{column}`` placeholder with that column's percent-encoded value."""
    url = F.lit(template)
    for column in columns:
        encoded = F.replace(
            F.url_encode(F.col(column).cast("string")), F.lit("+"), F.lit("%20")
        )
        url = F.replace(url, F.lit(f"{{{column}}}"), encoded)
    return url
