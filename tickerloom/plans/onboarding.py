"""Onboard listed symbols and their history using plain SQL, as any catalog user could.

The tables themselves enforce length limits and populate load timestamps.
"""

from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.text import strip_white_space
from tickerloom.operators import quarterly
from tickerloom.operators.checks import exceeds_length_limits
from tickerloom.operators.merge import find_new_rows, keep_last
from tickerloom.operators.responses import usable
from tickerloom.operators.tickers import (
    LISTING_COLUMNS,
    filter_by_tickers,
    with_normalized_ticker,
)
from tickerloom.plans import datasets
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import materialize, run_concurrently, staged
from tickerloom.sources import feeds
from tickerloom.warehouse.catalog import Catalog
from tickerloom.warehouse.tables import COMPANIES, PRICES, QUARTERLY, Table

_ONBOARDING_SUMMARY_SQL = """
SELECT ticker, listed IS NOT NULL AS stored, :retried AS retried, company_name, industry_name,
    coalesce(quarters, 0) AS quarters, coalesce(stamped, 0) AS stamped, coalesce(bars, 0) AS bars
FROM {candidates}
LEFT JOIN (SELECT *, true AS listed FROM IDENTIFIER(:companies)) USING (ticker)
LEFT JOIN (
    SELECT ticker, count(*) AS quarters, count_if(inserted_at >= to_timestamp_ntz(:started)) AS stamped
    FROM IDENTIFIER(:quarterly) GROUP BY ticker
) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS bars FROM IDENTIFIER(:daily_prices) GROUP BY ticker) USING (ticker)
"""


def onboard_symbols(context: Context, previous_load: date = date.max) -> JobResult:
    """Insert listed symbols missing from the companies table, with their quarters and prices, using SQL.

    Existing rows are never updated. If the companies insert fails on a length limit, it is retried with only the rows
    that fit. Quarters fetched on or after ``previous_load`` take precedence over earlier fetches. Returns a per-symbol
    summary queried from the three tables.
    """
    spark = context.spark
    catalog = context.warehouse.catalog or context.warehouse.attach()
    table_names = {
        table.label: catalog.name_of(table) for table in (COMPANIES, QUARTERLY, PRICES)
    }
    (started_at,) = spark.sql("SELECT string(localtimestamp())").first()

    with staged(
        find_new_rows(
            spark.table(table_names[COMPANIES.label]),
            _get_latest_listing(context),
            ["ticker"],
        )
    ) as candidates:
        needs_retry = not _insert_if_within_length_limits(
            catalog, COMPANIES, candidates
        )
        if needs_retry:
            _insert(
                catalog,
                COMPANIES,
                candidates.filter(~exceeds_length_limits(candidates).eqNullSafe(True)),
            )
        added = filter_by_tickers(
            candidates.select("ticker"), spark.table(table_names[COMPANIES.label])
        )
        quarters = _get_latest_quarters(context, previous_load)
        bars = datasets.price_history(context)
        run_concurrently(
            spark,
            lambda: _insert(
                catalog,
                QUARTERLY,
                filter_by_tickers(quarters, added).select(*QUARTERLY.key, "data"),
            ),
            lambda: _insert(
                catalog, PRICES, filter_by_tickers(bars, added).select(*PRICES.columns)
            ),
        )
        params = {**table_names, "retried": needs_retry, "started": started_at}
        summary = materialize(
            spark.sql(
                _ONBOARDING_SUMMARY_SQL, params, candidates=candidates.select("ticker")
            ),
            "onboarded",
        )
    return JobResult(summary, {"refused_inserts": int(needs_retry)})


def _get_latest_listing(context: Context) -> DataFrame:
    trimmed_columns = [
        strip_white_space(source).alias(name)
        for source, name in LISTING_COLUMNS.items()
    ]
    listing = with_normalized_ticker(
        context.landing.read(feeds.LISTING).select("ingest_seq", *trimmed_columns)
    )
    return keep_last(listing, ["ticker"]).drop("ingest_seq")


def _get_latest_quarters(context: Context, previous_load: date) -> DataFrame:
    responses = usable(
        quarterly.filter_to_quarter_grid(
            context.landing.read(feeds.STATEMENT_RESPONSES), context.settings.years
        )
    )
    flagged = responses.withColumn(
        "refetched", col("fetched_at").cast("date") >= previous_load
    )
    return keep_last(flagged, QUARTERLY.key, ["refetched", "ingest_seq"])


def _insert(catalog: Catalog, table: Table, rows: DataFrame) -> None:
    columns = ", ".join(rows.columns)
    catalog.spark.sql(
        f"INSERT INTO {catalog.name_of(table)} ({columns}) SELECT {columns} FROM {{rows}}",
        rows=rows,
    )


def _insert_if_within_length_limits(
    catalog: Catalog, table: Table, rows: DataFrame
) -> bool:
    try:
        _insert(catalog, table, rows)
    except PySparkException as error:
        if error.getCondition() != "EXCEED_LIMIT_LENGTH":
            raise
        return False
    return True
