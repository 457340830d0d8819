"""Asking the game search service, from the executors."""

import datetime
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes a search key; returns the status code and the body, or two nulls if nothing came back.
SearchFn = Callable[[str], tuple[int | None, str | None]]

# Outcomes that another attempt may improve on: no answer, throttling and server errors.
_RETRYABLE_STATUS_CODES = (None, 429, 500, 502, 503, 504)


def http_search(
    url: str, timeout: float = 10.0, attempts: int = 3, backoff: float = 1.0
) -> SearchFn:
    """A search over HTTP. ``{key}`` in the URL stands for the search key.

    Transient failures are tried again after ``backoff`` seconds, doubling each time.
    """
    if "{key}" not in url:
        raise ValueError("the search URL needs a {key} placeholder")

    def request(key: str) -> tuple[int | None, str | None]:
        address = url.replace("{key}", urllib.parse.quote(key, safe="+"))
        try:
            with urllib.request.urlopen(address, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, None
        except (OSError, http.client.HTTPException):
            return None, None

    def search(key: str) -> tuple[int | None, str | None]:
        status, body = request(key)
        for retry in range(attempts - 1):
            if status not in _RETRYABLE_STATUS_CODES:
                break
            time.sleep(backoff * 2**retry)
            status, body = request(key)
        return status, body

    return search


def ask_service(keys: DataFrame, search: SearchFn, connections: int) -> DataFrame:
    """The response to each ``search_key``, with at most ``connections`` requests in flight.

    Every evaluation of the result asks again, so write it before using it.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "search_key": pa.string(),
                "status_code": pa.int32(),
                "body": pa.string(),
                "fetched_at": pa.timestamp("us"),
            }
        )
        for batch in batches:
            responses = [
                dict(
                    zip(
                        schema.names,
                        (key, *search(key), datetime.datetime.now(datetime.UTC)),
                    )
                )
                for key in batch["search_key"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(responses, schema)

    columns = (
        "search_key string, status_code int, body string, fetched_at timestamp_ntz"
    )
    return (
        keys.select("search_key")
        .repartition(connections, "search_key")
        .mapInArrow(ask, columns)
    )
