"""Streaming job that updates balance sheets and cash flow statements as newer responses land."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from tickerloom.operators import statements
from tickerloom.operators.responses import validate_responses
from tickerloom.operators.sheets import to_lines
from tickerloom.plans.archives import append_versions
from tickerloom.plans.context import Context
from tickerloom.plans.quarantine import quarantine_responses
from tickerloom.runtime import cached, run_concurrently
from tickerloom.sources.feeds import STATEMENT_RESPONSES
from tickerloom.streaming.runner import StreamJob
from tickerloom.templates import Templates
from tickerloom.warehouse.tables import FAILED_STATEMENT_RESPONSES, Table

# One row holds all years of a statement, so a newer response replaces them together. A response with no years is kept as
# a tombstone that supersedes older ones. A direct cash flow is kept as a fallback in case a later indirect one is empty.
# The table is merge-on-read: each batch appends its rows, and readers select the latest version.
CURRENT_STATEMENTS = Table(
    "live.statements",
    "current_statements",
    {
        "ticker": "string",
        "statement": "string",
        "ingest_seq": "bigint",
        "sheets": "array<struct<year:int,amounts:map<int,double>>>",
    },
    key=("ticker", "statement", "ingest_seq"),
    combine={"ingest_seq": "max(ingest_seq)", "sheets": "max_by(sheets, ingest_seq)"},
)


def refresh_statements(context: Context, responses: DataFrame) -> None:
    """Replace each statement that has a newer valid response in the batch, and quarantine failed responses."""
    with context.warehouse.change() as txn, cached(
        validate_responses(responses)
    ) as validated:
        valid_responses = statements.filter_annual_responses(
            validated.filter("problem IS NULL")
        )
        new_versions = _to_stored_rows(
            statements.select_latest_documents(valid_responses),
            context.landing.templates,
        )
        run_concurrently(
            context.spark,
            lambda: append_versions(txn, CURRENT_STATEMENTS, new_versions),
            lambda: quarantine_responses(txn, FAILED_STATEMENT_RESPONSES, validated),
        )


def _to_stored_rows(documents: DataFrame, templates: Templates) -> DataFrame:
    keys = list(CURRENT_STATEMENTS.key)
    sheets = (
        statements.map_to_templates(documents, templates)
        .groupBy(*keys)
        .agg(collect_list(struct("year", "amounts")).alias("sheets"))
    )
    return (
        documents.withColumn("statement", statements.statement_name())
        .select(*keys)
        .join(sheets, keys, "left")
    )


def read_statements(context: Context) -> DataFrame:
    """Return every template line of the current statements, with the ``ingest_seq`` of its source response."""
    latest = CURRENT_STATEMENTS.combined(
        context.warehouse.read(CURRENT_STATEMENTS)
    ).filter("sheets IS NOT NULL")
    sheets = statements.prefer_indirect_cash_flow(latest).select(
        "ticker", "statement", "ingest_seq", inline("sheets")
    )
    lines = to_lines(sheets, context.landing.templates)
    return lines.select(
        "ticker", "statement", "year", "ordinal", "item", "value", "ingest_seq"
    )


STATEMENT_REFRESH = StreamJob(
    "statement_refresh", STATEMENT_RESPONSES, refresh_statements, read_statements
)
