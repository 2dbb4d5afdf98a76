"""Streaming job that computes hourly health metrics for the quote source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import truncate_to_hour
from tickerloom.operators.frames import union_all
from tickerloom.operators.merge import find_new_rows
from tickerloom.operators.responses import with_problem
from tickerloom.plans.context import Context
from tickerloom.sources.feeds import QUOTE_RESPONSES
from tickerloom.streaming.runner import StreamJob
from tickerloom.warehouse.tables import Table

_MONTH_PARTITION_EXPR = "trunc(CAST(hour_start AS date), 'month')"

# Each response's contribution to the hourly counts.
_COUNT_EXPRS = {
    "responses": "1L",
    "usable": "IF(problem IS NULL, 1L, 0L)",
    "no_quotes": "IF(problem = 'empty', 1L, 0L)",
    "failed": "IF(problem <> 'empty', 1L, 0L)",
    "quotes": "IF(problem IS NULL, json_array_length(data), 0L)",
}

FEED_HEALTH = Table(
    "live.feed_health",
    "feed_health",
    {
        "hour_start": "timestamp_ntz",
        "request": "string",
        **dict.fromkeys(_COUNT_EXPRS, "bigint"),
    },
    key=("hour_start", "request"),
    partition_by=_MONTH_PARTITION_EXPR,
)

# Deduplication state. A redelivered response keeps its original fetch time, so only that month's partition is scanned.
COUNTED_RESPONSES = Table(
    "live.counted_responses",
    "counted_responses",
    {"ingest_seq": "bigint", "hour_start": "timestamp_ntz"},
    key=("ingest_seq",),
    partition_by=_MONTH_PARTITION_EXPR,
)


def count_responses(context: Context, responses: DataFrame) -> None:
    """Add a batch's responses to the counts for their fetch hour, skipping any that were already counted."""
    count_columns = [F.expr(expr).alias(name) for name, expr in _COUNT_EXPRS.items()]
    with_hour = responses.withColumn("hour_start", truncate_to_hour("fetched_at"))
    metrics = (
        with_problem(with_hour)
        .select(*COUNTED_RESPONSES.columns, "request", *count_columns)
        .distinct()
    )
    with context.warehouse.change() as txn:
        processed = txn.read_partitions(
            COUNTED_RESPONSES, txn.partitions_touched(COUNTED_RESPONSES, with_hour)
        )
        new_metrics = txn.append(
            COUNTED_RESPONSES, find_new_rows(processed, metrics, COUNTED_RESPONSES.key)
        )
        txn.merge(FEED_HEALTH, _sum_counts(new_metrics), _sum_counts)


def read_health(context: Context) -> DataFrame:
    """Return the counts by hour and request type."""
    return context.warehouse.read(FEED_HEALTH)


def _sum_counts(*parts: DataFrame) -> DataFrame:
    return (
        union_all(parts)
        .groupBy(*FEED_HEALTH.key)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_EXPRS])
    )


HOURLY_HEALTH = StreamJob("feed_health", QUOTE_RESPONSES, count_responses, read_health)
