"""Datasets derived from the landed feeds and shared by jobs and reports.

Functions that accept ``tickers`` apply that filter before flattening any documents.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tickerloom.operators import (
    cleaning,
    prices,
    quarterly,
    ratio_inputs,
    statements,
    wide_feeds,
)
from tickerloom.operators.frames import union_tagged
from tickerloom.operators.ratios import RatioSource
from tickerloom.operators.sheets import from_panel, to_matrix
from tickerloom.operators.statements import ANNUAL_STATEMENTS
from tickerloom.operators.tickers import (
    distinct_tickers,
    get_exchange_tickers,
    filter_by_tickers,
)
from tickerloom.plans.context import Context
from tickerloom.plans.newest import newest_candidates
from tickerloom.runtime import materialize
from tickerloom.sources import feeds
from tickerloom.templates import BALANCE, CASH_DIRECT, CASH_FLOWS, INCOME, RATIO
from tickerloom.warehouse import tables
from tickerloom.warehouse.store import TableReader

PANELS = ("supplied", "income", "statements", "prices")
# Target bytes of JSON per task when flattening statements.
BODY_BYTES_PER_TASK = 32 << 20


def get_company_tickers(context: Context) -> DataFrame:
    """Return the distinct tickers in the companies table, normalized for joining with feeds."""
    return distinct_tickers(context.warehouse.read(tables.COMPANIES))


def get_listed_tickers(context: Context) -> DataFrame:
    """Return the tickers listed on the main exchanges."""
    return get_exchange_tickers(
        context.landing.read(feeds.EXCHANGE_MEMBERS), context.settings.exchanges
    )


def get_cleaned_companies(context: Context) -> DataFrame:
    """Return the companies table with cleaning rules applied, without writing it back."""
    return cleaning.clean_companies(context.warehouse.read(tables.COMPANIES))


def clean_ratios(context: Context) -> DataFrame:
    """Return the ratios table with cleaning rules applied, without writing it back."""
    return cleaning.clean_ratios(
        context.warehouse.read(tables.RATIOS), context.settings.years
    )


def build_ratio_reports(context: Context) -> DataFrame:
    """Build each ticker's report of cleaned ratios, with section headings and one column per year."""
    templates = context.landing.templates
    sheets = from_panel(
        clean_ratios(context).filter("ticker IS NOT NULL"), templates, RATIO
    )
    return to_matrix(sheets, templates, context.settings.years).drop("statement")


def get_annual_keys(reader: TableReader) -> DataFrame:
    """Return ``table_name, row_seq, ticker, year`` for every row of the five annual tables, with year cast to string."""

    def read_keys(table: tables.Table) -> DataFrame:
        return reader.read(table, ["row_seq", *table.key]).selectExpr(
            "row_seq", "ticker", "string(year) AS year"
        )

    return union_tagged(
        "table_name", {table.label: read_keys(table) for table in tables.ANNUAL_TABLES}
    )


def price_history(context: Context) -> DataFrame:
    """Return one bar per ticker and day from the secondary price source, from ``history_start`` to the run date."""
    settings = context.settings
    return prices.build_daily_bars(
        context.landing.read(feeds.PRICE_FEED),
        settings.history_start,
        settings.run_date,
    )


def statement_documents(
    context: Context,
    names: Sequence[str] = ANNUAL_STATEMENTS,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Return each ticker's latest usable response for the given annual statements."""
    return filter_by_tickers(
        statements.get_latest_usable_documents(
            context.landing.read(feeds.STATEMENT_RESPONSES), names
        ),
        tickers,
    )


def get_statement_lines(
    context: Context, names: Sequence[str] = ANNUAL_STATEMENTS
) -> DataFrame:
    """Flatten the latest statement responses into raw line items, with one row per line and year.

    Spark sizes tasks by compressed bytes, which would leave each task millions of lines to sort and group. To avoid
    this, the responses are materialized and repartitioned based on their uncompressed size.
    """
    observation = Observation()
    with statement_candidates(context, names) as candidates:
        observed = _documents(candidates).observe(
            observation, F.sum(octet_length("data")).alias("bytes")
        )
        documents = materialize(observed, "statement-documents")
    num_partitions = max(
        (observation.get["bytes"] or 0) // BODY_BYTES_PER_TASK + 1,
        context.spark.sparkContext.defaultParallelism,
    )
    return statements.flatten_documents(documents.repartition(num_partitions, "ticker"))


def _documents(responses: DataFrame) -> DataFrame:
    return responses.select("ticker", "report_type", "ingest_seq", "data")


def build_statement_sheets(
    context: Context,
    names: Sequence[str] = ANNUAL_STATEMENTS,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Map the latest statement responses to their templates. Direct cash flow is used only where indirect is missing."""
    return _documents_to_sheets(
        context, statement_documents(context, names, tickers), names
    )


@contextmanager
def statement_candidates(
    context: Context,
    names: Sequence[str] = ANNUAL_STATEMENTS,
    tickers: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the ``newest_candidates`` for the given annual statements."""
    responses = statements.filter_annual_responses(
        context.landing.locate(feeds.STATEMENT_RESPONSES), names
    )
    with newest_candidates(responses, ["ticker", "report_type"], tickers) as candidates:
        yield candidates


@contextmanager
def newest_sheets(
    context: Context, names: Sequence[str], tickers: DataFrame
) -> Iterator[DataFrame]:
    """Context-managed ``build_statement_sheets`` whose cost scales with the number of tickers rather than refetches."""
    with statement_candidates(context, names, tickers) as candidates:
        yield _documents_to_sheets(context, _documents(candidates), names)


def _documents_to_sheets(
    context: Context, documents: DataFrame, names: Sequence[str]
) -> DataFrame:
    sheets = statements.map_to_templates(documents, context.landing.templates)
    return (
        statements.prefer_indirect_cash_flow(sheets) if CASH_DIRECT in names else sheets
    )


def build_statement_panel(
    context: Context,
    names: Sequence[str],
    items: Sequence[str],
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Extract ``items`` from the latest statements as columns, with one row per ticker, ``statement`` and year."""
    return _documents_to_panel(
        context, statement_documents(context, names, tickers), names, items
    )


def _documents_to_panel(
    context: Context, documents: DataFrame, names: Sequence[str], items: Sequence[str]
) -> DataFrame:
    panel = statements.extract_items(documents, context.landing.templates, items)
    return (
        statements.prefer_indirect_cash_flow(panel) if CASH_DIRECT in names else panel
    )


def get_income_panel(context: Context, tickers: DataFrame | None = None) -> DataFrame:
    """Return the latest income statement for each ticker and completed year."""
    feed = context.landing.read(feeds.INCOME_WIDE)
    years = context.settings.finished_years
    return filter_by_tickers(
        wide_feeds.income_panel(feed, context.landing.templates, years), tickers
    )


def build_income_sheets(
    context: Context, tickers: DataFrame | None = None
) -> DataFrame:
    """Convert the income panel to statement sheets."""
    return from_panel(
        get_income_panel(context, tickers), context.landing.templates, INCOME
    )


def build_quarterly_panel(context: Context) -> DataFrame:
    """Build an income panel from the landed quarterly responses that pass archive validation."""
    responses = context.landing.read(feeds.STATEMENT_RESPONSES)
    validated = quarterly.validate_quarters(
        responses, get_company_tickers(context), context.settings.quarterly_years
    )
    return quarterly.build_income_panel(
        quarterly.get_accepted_quarters(validated), context.landing.templates
    )


def get_vendor_ratios(context: Context, tickers: DataFrame | None = None) -> DataFrame:
    """Return the selected vendor metrics per ticker and year."""
    feed = context.landing.read(feeds.VENDOR_RATIOS)
    return filter_by_tickers(
        wide_feeds.select_vendor_ratios(feed, context.settings.skipped_vendor_years),
        tickers,
    )


def build_aligned_inputs(
    context: Context,
    sources: RatioSource = RatioSource.ALL,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Join the vendor ratios to the inputs from ``sources`` on ticker and year. Other feeds are not read."""
    return ratio_inputs.join_annual_panels(
        *build_input_panels(context, sources, tickers).values()
    )


def build_input_panels(
    context: Context,
    sources: RatioSource = RatioSource.ALL,
    tickers: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the vendor ratios followed by the input panels for ``sources``, keyed by their names in ``PANELS``."""
    settings = context.settings
    panels = {"supplied": get_vendor_ratios(context, tickers)}
    if RatioSource.INCOME in sources:
        panels["income"] = ratio_inputs.build_income_inputs(
            get_income_panel(context, tickers)
        )
    if names := [BALANCE] * (RatioSource.BALANCE in sources) + [*CASH_FLOWS] * (
        RatioSource.CASH_FLOW in sources
    ):
        panels["statements"] = _build_statement_inputs(
            context, statement_documents(context, names, tickers), names
        )
    if RatioSource.PRICES in sources:
        closes = filter_by_tickers(
            prices.get_year_end_closes(price_history(context)), tickers
        )
        panels["prices"] = ratio_inputs.build_price_inputs(closes, settings.price_unit)
    return panels


@contextmanager
def newest_panels(
    context: Context, names: Sequence[str] = PANELS, tickers: DataFrame | None = None
) -> Iterator[dict[str, DataFrame]]:
    """Context-managed ``build_input_panels`` for the named panels. Superseded statement bodies are not validated."""
    panels = {
        name: panel
        for name, panel in build_input_panels(context, tickers=tickers).items()
        if name in names
    }
    with ExitStack() as stack:
        if "statements" in names:
            candidates = stack.enter_context(
                statement_candidates(context, tickers=tickers)
            )
            panels["statements"] = _build_statement_inputs(
                context, _documents(candidates), ANNUAL_STATEMENTS
            )
        yield panels


def _build_statement_inputs(
    context: Context, documents: DataFrame, names: Sequence[str]
) -> DataFrame:
    panel = _documents_to_panel(
        context,
        documents,
        names,
        ratio_inputs.BALANCE_ITEMS + ratio_inputs.CASH_FLOW_ITEMS,
    )
    return ratio_inputs.build_statement_inputs(panel, context.settings.par_value)
