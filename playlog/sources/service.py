"""Make rate-limited calls to the music service API from the executors."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playlog.functions.times import utc_now

# Takes one request row as a dict and returns the response body, or None if there was no response.
Fetch = Callable[[Mapping[str, Any]], str | None]


@dataclass(frozen=True)
class RateLimit:
    """Allows ``workers`` concurrent tasks, each pausing ``pause_sec`` every ``calls`` requests."""

    calls: int = 10
    pause_sec: float = 5.0
    workers: int = 4


def fetch_pages(requests: DataFrame, fetch: Fetch, limit: RateLimit) -> DataFrame:
    """Send one request per row and add the response as ``fetched_at`` and ``body`` columns.

    Each evaluation calls the API again, so write the result to storage before using it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Process one row at a time, since a full batch of responses could exhaust worker memory.
        single_row_batches = (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        )
        for request_count, request in enumerate(single_row_batches):
            if request_count and request_count % limit.calls == 0:
                sleep(limit.pause_sec)
            body = pa.array([fetch(request.to_pylist()[0])], pa.string())
            fetched_at = pa.array([utc_now()], pa.timestamp("us", "UTC"))
            yield request.append_column("fetched_at", fetched_at).append_column(
                "body", body
            )

    schema = (
        StructType(list(requests.schema))
        .add("fetched_at", "timestamp")
        .add("body", "string")
    )
    return requests.repartition(limit.workers).mapInArrow(fetch_partition, schema)


@dataclass(frozen=True)
class HttpFetch:
    """A :data:`Fetch` that sends selected request fields as the query parameters of an HTTP GET.

    ``token`` runs on the executors and returns the bearer token for a request, which keeps secrets
    out of tables. Throttled requests, server errors and connection failures are retried. If a
    request ends in an HTTP error, its body is returned as usual and quarantined downstream.
    """

    url: str
    parameters: tuple[str, ...]
    token: Callable[[Mapping[str, Any]], str]
    attempts: int = 4
    timeout_sec: float = 30.0

    def __call__(self, request: Mapping[str, Any]) -> str | None:
        query = {
            name: ",".join(value) if isinstance(value, list) else value
            for name in self.parameters
            if (value := request[name]) is not None
        }
        http_request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode(query)}"
        )
        http_request.add_unredirected_header(
            "Authorization", f"Bearer {self.token(request)}"
        )
        body = None
        for attempt in range(1, self.attempts + 1):
            backoff_sec = 2**attempt
            try:
                with urllib.request.urlopen(
                    http_request, timeout=self.timeout_sec
                ) as response:
                    return response.read().decode(errors="replace")
            except urllib.error.HTTPError as error:
                body = error.read().decode(errors="replace")
                if error.code != 429 and error.code < 500:
                    return body
                retry_after = error.headers.get("Retry-After", "")
                backoff_sec = int(retry_after) if retry_after.isdigit() else backoff_sec
            except (OSError, HTTPException):
                body = None
            if attempt < self.attempts:
                sleep(backoff_sec)
        return body
