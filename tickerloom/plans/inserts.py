"""Load landed or SQL-inserted rows unchanged, rejecting individual rows that violate a table constraint."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get_json_object,
    isnull,
    lit,
    struct,
)

from tickerloom.functions import first_matching_label
from tickerloom.functions.documents import to_json_document
from tickerloom.functions.numbers import within
from tickerloom.operators.checks import (
    FOREIGN_KEY,
    VALID_QUARTERS,
    YEAR_RANGE,
    exceeds_length_limits,
)
from tickerloom.operators.frames import empty_frame, lookup_join, union_all
from tickerloom.operators.merge import find_new_rows, deduplicate_feed
from tickerloom.operators.quarterly import filter_quarterly_responses
from tickerloom.operators.responses import filter_usable_responses
from tickerloom.operators.tickers import LISTING_COLUMNS, MAX_BROADCAST_TICKERS
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.quarantine import quarantine_rows
from tickerloom.plans.setup import FIXED_TABLES, enforce_fixed_rules
from tickerloom.runtime import materialize, run_concurrently
from tickerloom.sources import feeds
from tickerloom.warehouse.store import Transaction
from tickerloom.warehouse.tables import (
    COMPANIES,
    CORE_TABLES,
    PRICES,
    QUARTERLY,
    REJECTED_INSERTS,
    REJECTED_SQL_ROWS,
    Table,
)

INSERTED, DUPLICATE = "inserted", "duplicate"


def insert_landed_rows(context: Context) -> JobResult:
    """Insert the listing, the price feed and usable quarters unchanged, and quarantine constraint violations.

    Existing rows are never updated. If several rows share a new key, the first one ingested is kept. Returns the
    ``outcome`` of each incoming row: inserted, required, too_long, out_of_range, foreign_key or duplicate.
    """
    landing = context.landing
    listing = landing.scan(feeds.LISTING).withColumnsRenamed(LISTING_COLUMNS)
    bars = landing.scan(feeds.PRICE_FEED).withColumn("date", col("time").cast("date"))
    quarters = filter_usable_responses(
        filter_quarterly_responses(landing.read(feeds.STATEMENT_RESPONSES))
    )
    with context.warehouse.change() as change:
        enforce_fixed_rules(change, FIXED_TABLES)
        company_outcomes = _validate_and_insert(change, COMPANIES, listing)
        fact_outcomes = run_concurrently(
            context.spark,
            partial(_validate_and_insert, change, PRICES, bars),
            partial(
                _validate_and_insert,
                change,
                QUARTERLY,
                quarters.withColumnRenamed("fetched_at", "inserted_at"),
            ),
        )
        outcomes = union_all([company_outcomes, *fact_outcomes])
        quarantined_count = quarantine_rows(
            change, REJECTED_INSERTS, outcomes.filter(col("outcome") != INSERTED)
        )
    return JobResult(outcomes, {"quarantined_rows": quarantined_count})


def review_sql_inserts(context: Context) -> JobResult:
    """Validate SQL-inserted rows against the active constraints, which Spark cannot enforce, and quarantine violations.

    Valid rows are moved into their partitions. For duplicate keys, an existing row takes precedence, then the earliest
    insert. Returns the rejected rows as JSON, each with its ``outcome``.
    """
    rejected = [empty_frame(context.spark, REJECTED_SQL_ROWS.columns)]
    with context.warehouse.change() as change:
        for table in filter(change.rules, CORE_TABLES):
            existing, sql_batches = change.read_apart(table)
            for batch in sql_batches:
                arrival = expr(
                    "struct(_metadata.file_modification_time, _metadata.file_name, _metadata.row_index)"
                )
                outcomes = _with_insert_outcome(
                    change,
                    table,
                    batch.withColumn("arrival", arrival),
                    existing,
                    "arrival",
                )
                accepted = (
                    outcomes.filter(col("outcome") == INSERTED)
                    .select(batch.columns)
                    .drop("row_seq")
                )
                change.append(table, accepted, for_loose_rows=True)
                content = to_json_document(struct(batch.columns)).alias("content")
                location = [col("arrival.file_name").alias("file"), "arrival.row_index"]
                invalid = outcomes.filter(col("outcome") != INSERTED)
                rejected.append(
                    invalid.select(
                        *location,
                        lit(table.label).alias("table_name"),
                        "outcome",
                        content,
                    )
                )
        quarantined_count = quarantine_rows(
            change, REJECTED_SQL_ROWS, union_all(rejected)
        )
    return JobResult(union_all(rejected), {"quarantined_rows": quarantined_count})


def count_rejections_by_ticker(rejected: DataFrame) -> DataFrame:
    """Count the rows rejected by ``review_sql_inserts`` per table, ticker and ``outcome``."""
    ticker = get_json_object("content", "$.ticker").alias("ticker")
    return rejected.groupBy("table_name", ticker, "outcome").agg(
        count("*").alias("refused_rows")
    )


def _validate_and_insert(
    change: Transaction, table: Table, landed: DataFrame
) -> DataFrame:
    incoming = deduplicate_feed(landed.select("ingest_seq", *table.columns))
    outcomes = _with_insert_outcome(
        change, table, incoming, change.read(table), "ingest_seq"
    )
    change.append(
        table, outcomes.filter(col("outcome") == INSERTED).select(*table.columns)
    )
    return outcomes.select(
        lit(table.label).alias("table_name"), "ingest_seq", "ticker", "outcome"
    )


def _with_insert_outcome(
    change: Transaction,
    table: Table,
    incoming: DataFrame,
    existing: DataFrame,
    order: str,
) -> DataFrame:
    """Add an ``outcome`` column to the ``incoming`` rows. The ``order`` column must be unique per row."""
    checked = materialize(
        _with_row_violation(change, table, incoming, order), "offered-rows"
    )
    first_per_key = (
        checked.filter("broken_rule IS NULL")
        .groupBy(*table.key)
        .agg(F.min(order).alias(order))
    )
    to_insert = materialize(
        find_new_rows(existing, first_per_key, table.key).select(order), "new-keys"
    )
    flagged = checked.join(to_insert.withColumn("won", lit(INSERTED)), order, "left")
    return flagged.withColumn("outcome", coalesce("broken_rule", "won", lit(DUPLICATE)))


def _with_row_violation(
    change: Transaction, table: Table, rows: DataFrame, order: str
) -> DataFrame:
    """Add ``broken_rule``, the first row-level constraint that each row violates. Uniqueness is not checked."""
    rules = {
        "required": expr(" OR ".join(f"{name} IS NULL" for name in table.key)),
        "too_long": exceeds_length_limits(rows),
    }
    if YEAR_RANGE in table.rules:
        is_valid_quarter = (
            within("quarter", VALID_QUARTERS) if "quarter" in table.key else lit(True)
        )
        rules["out_of_range"] = ~(
            within("year", change.settings.years) & is_valid_quarter
        )
    if FOREIGN_KEY in table.rules:
        companies = change.read(COMPANIES).selectExpr("ticker", "true AS is_company")
        can_broadcast = companies.count() <= MAX_BROADCAST_TICKERS
        rows = lookup_join(rows, companies, "ticker", "left", [order], can_broadcast)
        rules[FOREIGN_KEY] = isnull("is_company")
    return rows.withColumn("broken_rule", first_matching_label(rules))
