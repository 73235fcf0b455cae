"""Fetch a table of requests on the executors, turning every answer or failure into a row."""

import gzip
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, BinaryIO, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.parse import quote_plus, urlencode, urlsplit
from urllib.request import Request as HttpRequest
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docklake.session import get_parallelism

TIMEOUT_SECONDS = 30

MAX_BODY_BYTES = 128 * 2**20
"""An answer that unpacks to more is recorded as a failed request, since it could take a task's other polls with it."""

_RESULT_FIELDS = (
    ("http_status", IntegerType(), pa.int32()),
    ("error", StringType(), pa.string()),
    ("body", StringType(), pa.string()),
    ("fetched_at", TimestampType(), pa.timestamp("us", tz="UTC")),
)
_REQUESTS_PER_CHUNK = 128  # Bounds the number of bodies that a task holds in memory.


@dataclass(frozen=True)
class Request:
    """One GET. ``params`` may hold secrets; ``row`` is the request's whole row, for transports that need more."""

    url: str
    timeout_seconds: int
    params: Mapping[str, str] = field(default_factory=dict, repr=False)
    row: Mapping[str, Any] = field(default_factory=dict, repr=False)


class Response(NamedTuple):
    status: int | None
    body: str | None


class TransportError(Exception):
    """No answer came. The message is the kind of failure, such as ``Timeout``, and is stored as the row's error."""


Transport = Callable[[Request], Response]


def http_get(request: Request) -> Response:
    """The default transport: one attempt over HTTP or HTTPS. An error status is an answer like any other."""
    address = urlsplit(request.url)
    if address.scheme not in ("http", "https"):
        raise TransportError("UnsupportedScheme")
    query = "&".join(
        part for part in (address.query, urlencode(request.params)) if part
    )
    prepared = HttpRequest(
        address._replace(query=query).geturl(), headers={"Accept-Encoding": "gzip"}
    )
    try:
        try:
            response = urlopen(prepared, timeout=request.timeout_seconds)
        except HTTPError as refusal:
            response = refusal
        with response:
            is_packed = response.headers.get("Content-Encoding") == "gzip"
            content = _read_body(
                gzip.GzipFile(fileobj=response, mode="rb") if is_packed else response
            )
    except OSError as failure:
        cause = failure.reason if isinstance(failure, URLError) else failure
        raise TransportError(
            "Timeout" if isinstance(cause, TimeoutError) else "ConnectionError"
        ) from None
    return Response(
        response.status,
        content.decode(response.headers.get_content_charset("utf-8-sig"), "replace"),
    )


def _read_body(body: BinaryIO) -> bytearray:
    content = bytearray()
    while chunk := body.read(2**20):
        content += chunk
        if len(content) > MAX_BODY_BYTES:
            raise TransportError("BodyTooLarge")
    return content


def fetch(
    requests: DataFrame,
    keep: Sequence[str],
    transport: Transport = http_get,
    param_columns: Sequence[str] = (),
    secret_params: Mapping[str, str] | None = None,
    tasks: int | None = None,
    threads_per_task: int = 8,
) -> DataFrame:
    """Make each request once, and return its ``keep`` columns with http_status, error, body and fetched_at.

    Every action on the result fetches again, so write it exactly once and work from what was written.

    Args:
        requests: Rows with a ``url`` and its ``timeout_seconds``.
        keep: The request columns to return.
        transport: Makes one request. Whatever it raises fails only that request.
        param_columns: Columns to send as query parameters.
        secret_params: Further parameters. They travel inside the tasks, and appear in no row, plan or error.
        tasks: Together with ``threads_per_task``, the most requests in flight. By default one task per core.
    """
    secrets = dict(secret_params or {})
    schema = StructType(
        [
            *requests.select(*keep).schema,
            *(StructField(name, kind) for name, kind, _ in _RESULT_FIELDS),
        ]
    )

    def attempt(row: dict[str, Any]) -> tuple:
        params = {**{name: str(row[name]) for name in param_columns}, **secrets}
        status = error = body = None
        try:
            status, body = transport(
                Request(row["url"], row["timeout_seconds"], params, row)
            )
        except Exception as failure:
            # The message of any other exception may quote the address, secrets included.
            error = (
                str(failure)
                if isinstance(failure, TransportError)
                else type(failure).__name__
            )
        return (
            status,
            _redact_secrets(error, secrets),
            _redact_secrets(body, secrets),
            datetime.now(timezone.utc),
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), _REQUESTS_PER_CHUNK):
                    chunk = batch.slice(start, _REQUESTS_PER_CHUNK)
                    outcomes = zip(*pool.map(attempt, chunk.to_pylist()))
                    added = [
                        pa.array(values, kind)
                        for values, (_, _, kind) in zip(outcomes, _RESULT_FIELDS)
                    ]
                    yield pa.record_batch(
                        [*chunk.select(keep).columns, *added], names=schema.names
                    )

    # Hashing, unlike dealing rows out in turn, gives a retried task the same requests.
    spread = requests.repartition(
        tasks or get_parallelism(requests.sparkSession), "url", *keep
    )
    return spread.mapInArrow(fetch_partition, schema)


def _redact_secrets(text: str | None, secrets: Mapping[str, str]) -> str | None:
    """Services like to quote a refused key in their answer."""
    for secret in secrets.values() if text else ():
        text = text.replace(secret, "[redacted]").replace(
            quote_plus(secret), "[redacted]"
        )
    return text
