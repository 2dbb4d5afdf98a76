"""Validate responses from the statement and quote sources and classify failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    isnull,
    max_by,
    struct,
    when,
)

from tickerloom.functions import first_matching_label, reusable
from tickerloom.functions.documents import is_empty_array, is_valid_json, is_json_array
from tickerloom.functions.text import has_content, normalize_ticker
from tickerloom.operators.frames import salted_join, with_column_evaluated_once
from tickerloom.operators.merge import deduplicate_feed
from tickerloom.operators.tickers import with_normalized_ticker

HTTP_OK = 200


def with_problem(responses: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the failure reason, or null for status 200 with a non-empty JSON array."""
    return with_column_evaluated_once(responses, "problem", _problem())


@reusable
def _problem() -> Column:
    status = col("status")
    failure_conditions = {
        "no_answer": status.isNull(),
        "http_error": status != HTTP_OK,
        "malformed": ~is_valid_json("data"),
        "not_array": ~is_json_array("data"),
        "empty": is_empty_array("data"),
    }
    return first_matching_label(failure_conditions)


def answered(responses: DataFrame) -> DataFrame:
    """Return responses with status 200 and a ticker, normalising the ticker. Bodies are not validated."""
    return with_normalized_ticker(responses.filter(f"status = {HTTP_OK}"))


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Return responses with status 200 and a non-empty JSON array."""
    return with_problem(responses).filter("problem IS NULL").drop("problem")


def usable(responses: DataFrame) -> DataFrame:
    """Return responses that have a ticker and pass validation, including redeliveries."""
    return filter_usable_responses(answered(responses))


def deduplicate_usable_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated usable responses. Redeliveries are dropped before any body is parsed."""
    return filter_usable_responses(deduplicate_feed(answered(responses)))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Label each response with its ``problem``, without a shuffle. A blank ticker takes precedence over the others."""
    labeled = with_problem(responses).withColumn(
        "ticker", when(has_content("ticker"), normalize_ticker("ticker"))
    )
    return labeled.withColumn(
        "problem", expr("IF(ticker IS NULL, 'no_ticker', problem)")
    )


def get_failures_with_recovery_status(
    validated_responses: DataFrame, request: Sequence[str]
) -> DataFrame:
    """Return distinct failed responses with their ``reason`` and whether the same ``request`` later ``recovered``.

    The request columns are compared as a struct, so the comparison is null-safe. ``first_of_ticker`` flags one failure
    per ticker, so counting the flagged rows gives a distinct count of tickers.
    """
    keyed = validated_responses.select(
        "ingest_seq", "problem", struct("ticker", *request).alias("asked")
    )
    failures = keyed.filter("problem IS NOT NULL").distinct()
    request_stats = keyed.groupBy("asked").agg(
        count("problem").alias("count"),
        expr("min(ingest_seq) FILTER (WHERE problem IS NOT NULL) AS first_failure"),
        expr("max(ingest_seq) FILTER (WHERE problem IS NULL) AS last_success"),
    )
    first_ticker_failure = F.min("first_failure").over(
        Window.partitionBy("asked.ticker")
    )
    failure_stats = request_stats.filter("count > 0").withColumn(
        "first_failure", first_ticker_failure
    )
    return salted_join(
        failures,
        failure_stats,
        "asked",
        "left",
        spread_by=["ingest_seq"],
        sizes=request_stats,
    ).selectExpr(
        *(
            "ingest_seq",
            "asked.ticker",
            "problem AS reason",
            "coalesce(last_success > ingest_seq, false) AS recovered",
        ),
        "asked.ticker IS NOT NULL AND ingest_seq = first_failure AS first_of_ticker",
    )


def add_failure_reasons(failed_tickers: DataFrame, responses: DataFrame) -> DataFrame:
    """Add an ``error`` message to each ticker that failed to load, based on the status of its latest response.

    Response bodies are not re-read; see the quarantine for details.
    """
    latest_attempts = (
        with_normalized_ticker(responses)
        .groupBy("ticker")
        .agg(
            max_by("status", "ingest_seq").alias("status"),
            F.max("ingest_seq").alias("ingest_seq"),
        )
    )
    error = (
        when(isnull("ingest_seq"), "no response has landed")
        .when(
            isnull("status"), format_string("response %d got no answer", "ingest_seq")
        )
        .when(
            col("status") != HTTP_OK,
            format_string("response %d has status %d", "ingest_seq", "status"),
        )
        .otherwise(format_string("response %d has no usable content", "ingest_seq"))
    )
    return failed_tickers.join(latest_attempts, "ticker", "left").select(
        "ticker", error.alias("error")
    )
