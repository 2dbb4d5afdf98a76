"""Jobs that store JSON response bodies in keyed VARIANT tables and profile their fields.

Each body is parsed once, on write, and retains all fields, including those no loader uses. Any path can be queried in
SQL with ``variant_get``. The tables always have one row per key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnull,
    lit,
    parse_json,
    when,
)

from tickerloom.functions.documents import is_valid_json
from tickerloom.functions.variants import PARSING_SETTINGS
from tickerloom.operators import quarterly, quotes
from tickerloom.operators.documents import Question, query_documents, flatten_paths
from tickerloom.operators.frames import (
    union_all,
    union_tagged,
    with_column_evaluated_once,
)
from tickerloom.operators.merge import keep_last, upsert
from tickerloom.operators.responses import HTTP_OK, usable
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import observe_counts, materialize, session_settings, staged
from tickerloom.sources.feeds import QUOTE_RESPONSES, STATEMENT_RESPONSES
from tickerloom.warehouse.store import TableReader
from tickerloom.warehouse.tables import TICKER_SHARD_EXPR, Table

_DOCUMENT_COLUMNS = {"document": "variant", "inserted_at": "timestamp_ntz"}

PRICE_JSON = Table(
    "documents.prices",
    "prices",
    {
        "ticker": "string",
        **_DOCUMENT_COLUMNS,
        "first_seq": "bigint",
        "last_seq": "bigint",
    },
    key=("ticker",),
    partition_by=TICKER_SHARD_EXPR,
)
QUARTERLY_JSON = Table(
    "documents.quarterly",
    "quarterly",
    {"ticker": "string", "year": "int", "quarter": "int", **_DOCUMENT_COLUMNS},
    key=quarterly.QUARTER_KEY,
    partition_by="year",
)
DOCUMENT_TABLES = {table.label: table for table in (PRICE_JSON, QUARTERLY_JSON)}

# Covers the nesting depth of typical response bodies. More deeply nested ones need additional passes.
LEVELS_PER_PASS = 5


def store_price_documents(
    context: Context, responses: DataFrame | None = None
) -> JobResult:
    """Upsert each ticker's latest price document from backfill ``responses`` (default: all landed responses).

    Each ticker retains the load time of its first document. Batches may overlap, be replayed or arrive out of order.
    Returns the table's keys and load times.
    """
    responses = (
        context.landing.read(QUOTE_RESPONSES) if responses is None else responses
    )
    latest = quotes.aggregate_document_versions(
        usable(quotes.filter_by_request(responses, quotes.BACKFILL))
    )
    update_conditions = dict.fromkeys(
        ("inserted_at", "first_seq"), "new.first_seq < old.first_seq"
    )
    return _store(
        context, PRICE_JSON, latest, version="last_seq", only_if=update_conditions
    )


def store_quarterly_documents(
    context: Context, responses: DataFrame | None = None
) -> JobResult:
    """Upsert one document per ticker and quarter from quarterly ``responses`` (default: all landed responses).

    A batch overwrites both the document and its load time. Returns the table's keys and load times.
    """
    responses = (
        context.landing.read(STATEMENT_RESPONSES) if responses is None else responses
    )
    latest = keep_last(
        usable(quarterly.filter_to_quarter_grid(responses, context.settings.years)),
        QUARTERLY_JSON.key,
    )
    return _store(context, QUARTERLY_JSON, quarterly.to_archive_rows(latest))


def ask(reader: TableReader, table: Table, query: Question) -> DataFrame:
    """Run ``query_documents`` against one of the ``DOCUMENT_TABLES`` without reading any feed."""
    return query_documents(reader.read(table), table.key, query)


def profile_fields(context: Context) -> JobResult:
    """Count each JSON path and value type in both response feeds, with first-seen and last-seen timestamps.

    Every HTTP 200 response with a valid JSON body is counted once, regardless of its structure. A path or type that
    appeared recently or has stopped appearing indicates schema drift in the source.
    """
    feeds = {
        "statements": context.landing.scan(STATEMENT_RESPONSES).withColumn(
            "request", expr("string(report_type)")
        ),
        "quotes": context.landing.scan(QUOTE_RESPONSES),
    }
    response_key = ["feed", "ingest_seq", "request", "fetched_at"]
    ok_responses = (
        union_tagged("feed", feeds)
        .filter(col("status") == HTTP_OK)
        .select(*response_key, "data")
    )
    with session_settings(context.spark, PARSING_SETTINGS):
        parsed_body = when(is_valid_json("data"), parse_json("data"))
        values = with_column_evaluated_once(
            ok_responses.dropDuplicates(response_key), "value", parsed_body
        ).filter("value IS NOT NULL")
        values, pass_results = (
            values.select(*response_key, lit("$").alias("path"), "value"),
            [],
        )
        while True:
            flattened = flatten_paths(values, LEVELS_PER_PASS)
            path_counts, observation = observe_counts(
                flattened.groupBy(*response_key, "path", "kind").count(),
                deeper=isnull("kind"),
            )
            pass_results.append(
                materialize(path_counts, "field-tallies").filter("kind IS NOT NULL")
            )
            if not observation.get["deeper"]:
                break
            values = materialize(flattened.filter("kind IS NULL"), "deeper-values")
    grouped_counts = union_all(pass_results).groupBy("feed", "request", "path", "kind")
    return JobResult(
        grouped_counts.agg(
            F.sum("count").alias("occurrences"),
            count_distinct("ingest_seq").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _store(
    context: Context, table: Table, latest: DataFrame, **upsert_options
) -> JobResult:
    with (
        session_settings(latest.sparkSession, PARSING_SETTINGS),
        staged(
            latest.withColumn("document", parse_json("data")).select(*table.columns)
        ) as batch,
        context.warehouse.change() as txn,
    ):
        merged = txn.merge(
            table, batch, partial(upsert, keys=table.key, **upsert_options)
        )
    return JobResult(merged.select(*table.key, "inserted_at"))
