"""Shared query helpers for opening input data and formatting dry-run results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.plans.context import Context, JobResult
from tickerloom.settings import Settings
from tickerloom.sources.extract import ExtractReader
from tickerloom.sources.landing import LandingArea

DataInput = str | Context

# A plain directory has no snapshot date, so it is read as of this run date. Pass a Context to override it.
DEFAULT_SETTINGS = Settings(run_date=date(2025, 11, 4))
# Date of the preceding load, used by queries that demonstrate an incremental load.
PREVIOUS_LOAD = date(2025, 10, 24)


def open_seeded_context(spark: SparkSession, data: DataInput) -> Context:
    """Return a context with the feeds from ``data`` and a writable scratch warehouse seeded with its stored rows."""
    if isinstance(data, Context):
        return Context.trial(data.landing, data.warehouse.snapshot(), data.settings)
    landing = LandingArea(spark, data)
    return Context.trial(landing, ExtractReader(landing), DEFAULT_SETTINGS)


def open_empty_context(spark: SparkSession, data: DataInput) -> Context:
    """Return a context with the feeds from ``data`` and an empty scratch warehouse."""
    context = open_seeded_context(spark, data)
    return Context.trial(context.landing, None, context.settings)


@contextmanager
def in_catalog(trial: Context) -> Iterator[Context]:
    """Register a dry-run context's tables in the SQL catalog under unique namespaces that are dropped on exit."""
    prefix = f"trial_{uuid.uuid4().hex}_"
    trial.warehouse.attach(prefix)
    try:
        yield trial
    finally:
        for (namespace,) in trial.spark.sql(
            f"SHOW NAMESPACES LIKE '{prefix}*'"
        ).collect():
            trial.spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def split_by_fetch_date(
    responses_df: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split responses into those fetched before ``cutoff_date`` and those fetched on or after it."""
    before_cutoff = f"fetched_at < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'"
    return responses_df.filter(before_cutoff), responses_df.filter(
        f"NOT {before_cutoff}"
    )


def get_added_rows(load_result: JobResult) -> DataFrame:
    """Return the rows a load added to an annual table, casting ``year`` to int in case the table is not cleaned yet."""
    return load_result.rows.drop("row_seq").withColumn("year", col("year").cast("int"))
