"""Quarantine records that cannot be loaded, so that a bad ticker or response neither fails a job nor gets lost."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tickerloom.operators import quotes
from tickerloom.operators.frames import union_all, union_tagged
from tickerloom.operators.merge import find_new_rows
from tickerloom.operators.responses import (
    deduplicate_usable_responses,
    get_failures_with_recovery_status,
    validate_responses,
)
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import cached, observe_counts, materialize, run_concurrently
from tickerloom.sources import feeds
from tickerloom.warehouse import tables
from tickerloom.warehouse.store import Transaction

NO_DATA = "no_data"


def quarantine_rows(change: Transaction, table: tables.Table, rows: DataFrame) -> int:
    """Append rows to a quarantine table, skipping existing keys so reruns are idempotent. Returns the number added."""
    deduplicated = rows.select(*table.columns).dropDuplicates(list(table.key))
    new_rows, counts = observe_counts(
        find_new_rows(change.read(table), deduplicated, table.key)
    )
    change.append(table, new_rows)
    return counts.get["rows"]


def quarantine_responses(
    change: Transaction, table: tables.Table, inspected: DataFrame
) -> int:
    """Quarantine the ``inspected`` responses that failed validation, including their bodies."""
    return quarantine_rows(change, table, inspected.filter("problem IS NOT NULL"))


def record_failed_tickers(change: Transaction, job: str, *errors: DataFrame) -> int:
    """Overwrite the job's failed tickers table with rows of ``ticker`` and ``error``, and return the row count.

    ``problem`` names the violated constraint, and defaults to ``NO_DATA`` for inputs without that column.
    """
    rows = union_all(
        df if "problem" in df.columns else df.withColumn("problem", lit(NO_DATA))
        for df in errors
    )
    rows, counts = observe_counts(
        rows.withColumn("run_date", lit(change.settings.run_date)).hint("rebalance")
    )
    change.replace(tables.failed_tickers(job), rows)
    return counts.get["rows"]


def quarantine_failed_responses(context: Context) -> JobResult:
    """Quarantine every unusable statement and quote response, and report whether a retry succeeded.

    Each body is parsed once, and valid bodies are then dropped. Tickers with a failed response are counted per source
    while the report is written, which avoids an extra Spark job.
    """

    def validate_feed(feed: feeds.Feed) -> DataFrame:
        return validate_responses(context.landing.read(feed)).withColumn(
            "data", expr("IF(problem IS NULL, NULL, data)")
        )

    with (
        context.warehouse.change() as change,
        cached(validate_feed(feeds.STATEMENT_RESPONSES)) as validated_statements,
        cached(validate_feed(feeds.QUOTE_RESPONSES)) as validated_quotes,
    ):
        failures = {
            "statements": get_failures_with_recovery_status(
                validated_statements, ["report_type", "year", "quarter"]
            ),
            "quotes": get_failures_with_recovery_status(
                validated_quotes, ["request", "end_date"]
            ),
        }
        metrics = {
            f"failed_tickers_in_{feed}": expr(f"feed = '{feed}' AND first_of_ticker")
            for feed in failures
        }
        failed, counts = observe_counts(union_tagged("feed", failures), **metrics)
        report, *_ = run_concurrently(
            context.spark,
            partial(
                change.replace, tables.FAILURE_REPORT, failed.drop("first_of_ticker")
            ),
            partial(
                quarantine_responses,
                change,
                tables.FAILED_STATEMENT_RESPONSES,
                validated_statements,
            ),
            partial(
                quarantine_responses,
                change,
                tables.FAILED_QUOTE_RESPONSES,
                validated_quotes,
            ),
        )
    return JobResult(report, {name: counts.get[name] for name in metrics})


def screen_quotes(context: Context) -> JobResult:
    """Quarantine landed quotes that have no valid date. Returns the remaining quotes as typed bars."""
    responses = deduplicate_usable_responses(
        context.landing.scan(feeds.QUOTE_RESPONSES)
    )
    parsed = materialize(quotes.parse_quotes(responses), "parsed-quotes")
    with context.warehouse.change() as change:
        quarantined_count = quarantine_rows(
            change, tables.UNDATED_QUOTES, quotes.filter_undated_quotes(parsed)
        )
    return JobResult(
        quotes.filter_dated_quotes(parsed), {"quarantined_quotes": quarantined_count}
    )
