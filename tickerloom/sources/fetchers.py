"""Fetch data for many tickers from a remote source in parallel.

A fetcher takes a DataFrame of requests and adds ``answered``, ``status`` and ``data`` columns. Jobs take a fetcher as a
parameter, so the library contains no endpoints or credentials and can also run against recorded responses.
"""

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.operators.frames import to_ddl
from tickerloom.operators.merge import keep_last
from tickerloom.operators.tickers import with_normalized_ticker

Fetcher = Callable[[DataFrame], DataFrame]

_FETCH_RESULT_COLUMNS = {"answered": "boolean", "status": "int", "data": "string"}
_REQUESTS_PER_BATCH = 64


def make_replay_fetcher(recorded_df: DataFrame) -> Fetcher:
    """Create a fetcher that returns the latest recorded response for each request, regardless of status."""

    def fetch(requests_df: DataFrame) -> DataFrame:
        request_keys = requests_df.columns
        responses_df = keep_last(
            with_normalized_ticker(recorded_df).select(
                *request_keys, "ingest_seq", "status", "data"
            ),
            request_keys,
        )
        return requests_df.join(responses_df, request_keys, "left").selectExpr(
            *request_keys, "ingest_seq IS NOT NULL AS answered", "status", "data"
        )

    return fetch


def make_live_fetcher(
    request_fn: Callable[..., tuple[int, str]],
    connections: int = 8,
    delay_seconds: float = 0.0,
) -> Fetcher:
    """Create a fetcher that calls ``request_fn(**request)`` on the executors to get an HTTP status and response body.

    To respect rate limits, at most ``connections`` calls run concurrently, each followed by a ``delay_seconds`` sleep.
    An exception marks only that request as unanswered. A retried task repeats its calls.
    """

    def send_request(request: dict) -> tuple[bool, int | None, str | None]:
        try:
            status, body = request_fn(**request)
        except Exception:
            return False, None, None
        finally:
            time.sleep(delay_seconds)
        return True, status, body

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                requests = batch.slice(offset, _REQUESTS_PER_BATCH)
                answered, statuses, bodies = zip(
                    *map(send_request, requests.to_pylist())
                )
                response_arrays = [
                    pa.array(answered),
                    pa.array(statuses, pa.int32()),
                    pa.array(bodies, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(
                    requests.columns + response_arrays,
                    [*requests.schema.names, *_FETCH_RESULT_COLUMNS],
                )

    def fetch(requests_df: DataFrame) -> DataFrame:
        repartitioned_df = requests_df.repartition(connections, *requests_df.columns)
        return repartitioned_df.mapInArrow(
            fetch_batches, to_ddl({**dict(requests_df.dtypes), **_FETCH_RESULT_COLUMNS})
        )

    return fetch
