"""Parse quote responses (JSON arrays of daily quotes) into typed OHLCV bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    col,
    count,
    date_format,
    explode,
    get_json_object,
    isnull,
    json_object_keys,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from tickerloom.functions import ColumnOrName
from tickerloom.functions.dates import (
    PREVIEW_DATE_FORMAT,
    extract_date_string,
    parse_day,
)
from tickerloom.functions.documents import (
    quote_numeric_fields,
    parse_objects,
    to_json_document,
)
from tickerloom.functions.numbers import format_volume, parse_decimal, parse_volume
from tickerloom.operators.merge import keep_first, keep_last
from tickerloom.operators.responses import deduplicate_usable_responses, usable

# Mapping from bar column to JSON key in the source quote.
PRICE_KEYS = {
    "open": "priceOpen",
    "high": "priceHigh",
    "low": "priceLow",
    "close": "priceClose",
}
VOLUME_KEY = "totalVolume"
CATCH_UP_VOLUME_KEY = "volume"

# Request types: full history backfill, incremental load since the last run, and intraday poll.
BACKFILL = "backfill"
CATCH_UP = "catch_up"
TODAY = "today"

# Ingestion order of quotes: by response, then by position within the response.
INGEST_ORDER = ("ingest_seq", "position")

# Aggregations that merge the versions of a ticker's document, keeping the latest body and the first load time.
VERSION_MERGE_EXPRS = {
    "data": "max_by(data, last_seq)",
    "inserted_at": "min_by(inserted_at, first_seq)",
    "versions": "sum(versions)",
    "first_seq": "min(first_seq)",
    "last_seq": "max(last_seq)",
}


def filter_by_request(responses: DataFrame, request_type: str) -> DataFrame:
    """Return the responses for the given request type."""
    return responses.filter(col("request") == request_type)


def parse_quotes(
    usable_responses: DataFrame, volume_key: str = VOLUME_KEY, first: int | None = None
) -> DataFrame:
    """Parse responses into one typed row per quote, optionally limited to the ``first`` N quotes of each response.

    A quote without a valid date gets a null ``date`` and keeps its JSON text in ``quote``.
    """
    quotes = _explode_quotes(
        usable_responses, "data", ["date", *PRICE_KEYS.values(), volume_key], first
    )
    return quotes.withColumn("date", parse_day("quote.date")).select(
        "ingest_seq",
        "position",
        "ticker",
        "request",
        "date",
        *_price_columns(),
        parse_volume(f"quote.{volume_key}").alias("volume"),
        when(isnull("date"), to_json_document("quote")).alias("quote"),
    )


def filter_dated_quotes(quotes: DataFrame) -> DataFrame:
    """Return the parsed quotes that have a valid date, as bars."""
    return quotes.filter("date IS NOT NULL").drop("quote")


def filter_undated_quotes(quotes: DataFrame) -> DataFrame:
    """Return the parsed quotes that have no valid date and should be quarantined."""
    return quotes.filter("date IS NULL").select(
        "ingest_seq", "position", "ticker", "quote"
    )


def deduplicate_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the first quote per ticker and date, plus all undated quotes. Expects one document per ticker."""
    keyed_quotes = quotes.withColumn(
        "undated_position", F.expr("IF(date IS NULL, position, NULL)")
    )
    return keep_first(
        keyed_quotes, ["ticker", "date", "undated_position"], ["position"]
    ).drop("undated_position")


def parse_bars(responses: DataFrame, volume_key: str = VOLUME_KEY) -> DataFrame:
    """Parse all usable responses into bars without a shuffle. Duplicate dates and redeliveries are retained."""
    return filter_dated_quotes(parse_quotes(usable(responses), volume_key))


def get_latest_backfill_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable backfill response for each ticker."""
    backfills = filter_by_request(responses, BACKFILL).select(
        "ticker", "ingest_seq", "request", "status", "data"
    )
    return keep_last(usable(backfills), ["ticker"])


def aggregate_document_versions(responses: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``responses`` into each ticker's latest body, first fetch time and version count."""
    versions = responses.selectExpr(
        *("ticker", "data", "fetched_at AS inserted_at", "1L AS versions"),
        *("ingest_seq AS first_seq", "ingest_seq AS last_seq"),
    )
    return versions.groupBy("ticker").agg(
        *[F.expr(expr).alias(name) for name, expr in VERSION_MERGE_EXPRS.items()]
    )


def parse_polled_bars(responses: DataFrame, complete_only: bool = False) -> DataFrame:
    """Parse the first quote of each intraday poll response into a bar.

    With ``complete_only``, quotes missing a price or volume key are skipped. A key with a null value counts as present.
    """
    polls = usable(filter_by_request(responses, TODAY))
    if complete_only:
        json_keys = json_object_keys(get_json_object("data", "$[0]"))
        polls = polls.filter(
            array_size(array_except(lit([*PRICE_KEYS.values(), VOLUME_KEY]), json_keys))
            == 0
        )
    return filter_dated_quotes(parse_quotes(polls, first=1))


def aggregate_polls(polls: DataFrame) -> DataFrame:
    """Aggregate polls into one bar per ticker and date.

    Open, high and low come from the first poll (``opened_by``); close and volume come from the last.
    """
    return (
        polls.distinct()
        .groupBy("ticker", "date")
        .agg(
            *[
                min_by(name, "ingest_seq").alias(name)
                for name in ("open", "high", "low")
            ],
            *[max_by(name, "ingest_seq").alias(name) for name in ("close", "volume")],
            F.max("ingest_seq").alias("ingest_seq"),
            F.min("ingest_seq").alias("opened_by"),
            count("*").alias("polls"),
        )
    )


def to_first_and_last_polls(aggregated_bars: DataFrame) -> DataFrame:
    """Expand each aggregated bar into synthetic rows for its first and last poll.

    Re-aggregating these rows with new polls gives the same prices and volume as aggregating the full poll history.
    """
    polls = aggregated_bars.withColumn(
        "ingest_seq", explode(array_distinct(array("opened_by", "ingest_seq")))
    )
    return polls.withColumn("position", lit(1)).drop("opened_by", "polls")


def get_raw_quotes_for_day(responses: DataFrame, day: date) -> DataFrame:
    """Return all quotes for ``day``, preserving the raw source text of their fields."""
    fields = {
        "date": "date",
        **{name: PRICE_KEYS[name] for name in ("low", "high", "open")},
    }
    keys = list(fields.values())
    # Pre-filter by substring to avoid parsing most bodies. Only a Unicode escape could cause a false negative.
    body = col("data")
    candidates = deduplicate_usable_responses(
        responses.filter(body.contains(day.isoformat()) | body.contains("\\u00"))
    )
    quotes = _explode_quotes(candidates, quote_numeric_fields("data", keys), keys)
    exprs = [f"quote.{key} AS {name}_text" for name, key in fields.items()]
    return quotes.filter(
        extract_date_string("quote.date") == day.isoformat()
    ).selectExpr("ticker", *INGEST_ORDER, *exprs)


def preview(documents: DataFrame, max_quotes: int = 5) -> DataFrame:
    """Return up to ``max_quotes`` quotes from the start of each document, with volume and date formatted for display."""
    return (
        _explode_quotes(
            documents,
            "data",
            ["date", *PRICE_KEYS.values(), VOLUME_KEY],
            first=max_quotes,
        )
        .withColumn("date", parse_day("quote.date"))
        .filter("date IS NOT NULL")
        .select(
            "ticker",
            "position",
            *_price_columns(),
            format_volume(parse_decimal(f"quote.{VOLUME_KEY}")).alias("volume_text"),
            date_format("date", PREVIEW_DATE_FORMAT).alias("date_text"),
        )
    )


def _explode_quotes(
    responses: DataFrame,
    body: ColumnOrName,
    keys: Sequence[str],
    first: int | None = None,
) -> DataFrame:
    """Explode the JSON array into rows with a 1-based ``position`` and a ``quote`` struct of string fields."""
    parsed = parse_objects(body, keys)
    elements = posexplode(parsed if first is None else F.slice(parsed, 1, first)).alias(
        "index", "quote"
    )
    return responses.select("ingest_seq", "ticker", "request", elements).selectExpr(
        "*", "index + 1 AS position"
    )


def _price_columns() -> list[Column]:
    return [
        parse_decimal(f"quote.{key}").alias(name) for name, key in PRICE_KEYS.items()
    ]
