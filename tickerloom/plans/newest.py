"""Find the latest usable response for each request without validating superseded response bodies.

The latest responses are selected using only the metadata columns, and their bodies are then read by file and row.
Older responses are read only for requests whose latest response is unusable.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from tickerloom.operators.frames import (
    RUNTIME_FILTER_SETTINGS,
    ensure_min_parallelism,
    salted_join,
)
from tickerloom.operators.merge import keep_last
from tickerloom.operators.responses import (
    answered,
    with_problem,
    filter_usable_responses,
)
from tickerloom.operators.tickers import filter_by_tickers
from tickerloom.runtime import observe_counts, session_settings, staged

# Row locations (two numbers) or request keys (a ticker and a number) broadcast as a few dozen megabytes at this limit.
MAX_BROADCAST_REQUESTS = 500_000


@contextmanager
def newest_candidates(
    located: DataFrame, request: Sequence[str], tickers: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the latest usable responses, one row per ``request`` key, optionally filtered to ``tickers``.

    ``located`` must have ``file`` and ``row`` columns. ``fell_back`` is true where a newer response was unusable.
    """
    responses = answered(located).withColumn("file_hash", xxhash64("file"))
    latest = keep_last(
        responses.select(*request, "ingest_seq", "file", "file_hash", "row"), request
    )
    observation = Observation()
    metrics = [F.count("*").alias("count"), collect_set("file").alias("files")]
    locations = (
        filter_by_tickers(latest, tickers)
        .select("file", "file_hash", "row")
        .observe(observation, *metrics)
    )
    with session_settings(located.sparkSession, RUNTIME_FILTER_SETTINGS), staged(
        locations
    ) as locations:
        bodies = _read_selected_rows(responses, locations, **observation.get).select(
            *request, "ingest_seq", "status", "data"
        )
        validated, validation_counts = observe_counts(
            with_problem(bodies), unusable=isnotnull("problem")
        )
        with staged(validated, compression="zstd") as validated:
            candidates = (
                validated.filter("problem IS NULL")
                .drop("problem")
                .withColumn("fell_back", lit(False))
            )
            # Redelivered responses in a text file share a row location, so deduplicate again.
            if validation_counts.get["rows"] > observation.get["count"]:
                candidates = keep_last(candidates, request)
            if count := validation_counts.get["unusable"]:
                failed = validated.filter("problem IS NOT NULL").select(*request)
                older = filter_usable_responses(
                    _filter_by_requests(responses.select(bodies.columns), failed, count)
                )
                candidates = candidates.unionByName(
                    keep_last(older, request).withColumn("fell_back", lit(True))
                )
            yield candidates


def _read_selected_rows(
    responses: DataFrame, places: DataFrame, count: int, files: Sequence[str]
) -> DataFrame:
    """Read the rows at the locations in ``places``, skipping other files and filtering out other rows at the scan."""
    pruned = responses.filter(col("file").isin(files))
    # Spark builds a runtime Bloom filter only from a join side that has a predicate.
    join_keys = places.filter("file >= ''").select(
        struct("file_hash", "row").alias("place")
    )
    join_keys = broadcast(join_keys) if count <= MAX_BROADCAST_REQUESTS else join_keys
    return ensure_min_parallelism(
        pruned.join(join_keys, struct("file_hash", "row") == col("place"), "left_semi"),
        pruned,
    )


def _filter_by_requests(
    responses: DataFrame, requests: DataFrame, count: int
) -> DataFrame:
    if count <= MAX_BROADCAST_REQUESTS:
        return ensure_min_parallelism(
            responses.join(broadcast(requests), requests.columns, "left_semi"),
            responses,
        )
    return salted_join(
        responses, requests, requests.columns, "left_semi", spread_by=["ingest_seq"]
    )
