"""Data quality checks for financial statements: accounting identities and restatement detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, sha2, unhex

from tickerloom.functions import ColumnOrName, as_column
from tickerloom.operators.merge import deduplicate_feed
from tickerloom.operators.ordering import with_previous_row
from tickerloom.operators.responses import answered, usable
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.operators.statements import filter_annual_responses, flatten_documents

# Rounding tolerance in VND: amounts that differ by at most this much are treated as equal.
TOLERANCE = 1.0

# Mapping from rule name to a reported total and the components that should sum to it.
IDENTITIES = {
    "balanced": ("total_assets", ["total_funding"]),
    "asset_parts": ("total_assets", ["current_assets", "long_term_assets"]),
    "funding_parts": ("total_funding", ["liabilities", "total_equity"]),
    "cash_parts": ("net_cash_flow", ["cfo", "cfi", "cff"]),
    "cash_agrees": ("closing_cash", ["cash_and_equivalents"]),
}
IDENTITY_ITEMS = sorted(
    {item for total, parts in IDENTITIES.values() for item in (total, *parts)}
)


def amounts_within_tolerance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two amounts differ by at most ``TOLERANCE``, or null if either is null."""
    return F.abs(as_column(left) - as_column(right)) <= TOLERANCE


def check_accounting_identities(panel: DataFrame) -> DataFrame:
    """Evaluate each accounting identity per ticker and year, skipping identities with a null item.

    ``panel`` must have the ``IDENTITY_ITEMS`` of balance sheets and cash flow statements, with one row per statement.
    """
    annual_items = panel.groupBy(*ANNUAL_KEY).agg(
        *[F.max(item).alias(item) for item in IDENTITY_ITEMS]
    )
    stack_args = ", ".join(
        f"{rule!r}, {total}, {' + '.join(parts)}"
        for rule, (total, parts) in IDENTITIES.items()
    )
    return (
        annual_items.selectExpr(
            *ANNUAL_KEY,
            f"stack({len(IDENTITIES)}, {stack_args}) AS (rule, stated, expected)",
        )
        .filter("stated IS NOT NULL AND expected IS NOT NULL")
        .withColumn("holds", amounts_within_tolerance("stated", "expected"))
    )


def get_response_versions(responses: DataFrame) -> DataFrame:
    """Return one row per usable annual response, with a SHA-256 ``digest`` in place of its body."""
    digest = unhex(sha2("data", 256)).alias("digest")
    return (
        usable(filter_annual_responses(responses))
        .select("ticker", "report_type", "ingest_seq", digest)
        .distinct()
    )


def find_restatements(responses: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the values that changed between consecutive ``versions`` from ``get_response_versions``.

    Most refetches return an identical body, so only pairs with different digests are parsed. Partitioning by version
    pair avoids skew from frequently refetched tickers.
    """
    changes = (
        with_previous_row(versions, ["ticker", "report_type"], "ingest_seq", ["digest"])
        .filter("digest <> previous.digest")
        .selectExpr(
            "ticker", "report_type", "ingest_seq", "previous.ingest_seq AS previous_seq"
        )
    )
    bodies = deduplicate_feed(answered(filter_annual_responses(responses))).selectExpr(
        "ingest_seq AS body_seq", "data"
    )
    pairs = changes.withColumn(
        "body_seq", explode(array("previous_seq", "ingest_seq"))
    ).join(bodies, "body_seq")
    return (
        flatten_documents(pairs.repartition("ingest_seq"))
        .groupBy(
            "ingest_seq",
            "label",
            "occurrence",
            "year",
            "ticker",
            "report_type",
            "previous_seq",
        )
        .agg(
            expr("max(value) FILTER (WHERE body_seq = previous_seq) AS old_value"),
            expr("max(value) FILTER (WHERE body_seq = ingest_seq) AS new_value"),
            count("*").alias("sides"),
        )
        .filter("sides = 2 AND NOT old_value <=> new_value")
        .drop("sides")
    )
