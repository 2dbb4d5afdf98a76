"""Ad hoc queries on stored JSON documents and field profiling of raw source payloads."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.documents import Condition, Question
from tickerloom.operators.frames import empty_frame, union_all, union_tagged
from tickerloom.operators.quotes import PRICE_KEYS, VOLUME_KEY
from tickerloom.plans import documents
from tickerloom.plans.documents import PRICE_JSON, QUARTERLY_JSON
from tickerloom.queries.data import (
    PREVIOUS_LOAD,
    DataInput,
    open_seeded_context,
    open_empty_context,
    split_by_fetch_date,
)
from tickerloom.runtime import run_concurrently
from tickerloom.sources.feeds import QUOTE_RESPONSES, STATEMENT_RESPONSES, Feed
from tickerloom.templates import INCOME, Templates
from tickerloom.warehouse.tables import Table

DocumentQueries = Mapping[str, tuple[Table, Question]]


def document_query(
    spark: SparkSession, data: DataInput, questions: DocumentQueries | None = None
) -> DataFrame:
    """Dry-run a two-batch load of price and quarterly documents, then run the queries in ``questions`` on them.

    The default queries find high-volume days, quotes with a note, and loss-making quarters. Year and quarter are 0 for
    price documents.
    """
    context = open_empty_context(spark, data)

    def store_batches(job: Callable, feed: Feed) -> None:
        for batch_df in split_by_fetch_date(context.landing.read(feed), PREVIOUS_LOAD):
            job(context, batch_df)

    run_concurrently(
        spark,
        partial(store_batches, documents.store_price_documents, QUOTE_RESPONSES),
        partial(
            store_batches, documents.store_quarterly_documents, STATEMENT_RESPONSES
        ),
    )
    questions = questions or _build_default_queries(context.landing.templates)
    result_dfs = {
        name: documents.ask(context.warehouse, *query_args)
        for name, query_args in questions.items()
    }
    empty_keys_df = empty_frame(
        spark,
        {"question": "string", "ticker": "string", "year": "int", "quarter": "int"},
    )
    return union_all([empty_keys_df, union_tagged("question", result_dfs)]).fillna(
        0, ["year", "quarter"]
    )


def payload_field_profile(spark: SparkSession, data: DataInput) -> DataFrame:
    """Profile each JSON path and type in the landed responses: its frequency and when it was first and last seen."""
    return documents.profile_fields(open_seeded_context(spark, data)).rows


def _build_default_queries(templates: Templates) -> DocumentQueries:
    high_volume = Condition(VOLUME_KEY, ">=", 100_000)
    amount_path = "values[0].value"
    loss_conditions = [
        Condition("name", "=", templates.label(INCOME, "parent_profit")),
        Condition(amount_path, "<", 0),
    ]
    return {
        "heavy_days": (
            PRICE_JSON,
            Question(["date", PRICE_KEYS["close"], VOLUME_KEY], [high_volume]),
        ),
        "noted": (PRICE_JSON, Question(["date", "note"], [Condition("note")])),
        "losses": (QUARTERLY_JSON, Question(["name", amount_path], loss_conditions)),
    }
