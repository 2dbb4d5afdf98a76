"""Helpers for building small market datasets in tests. All tickers, labels, figures and malformed bodies are synthetic."""

import json
import os
import uuid
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.frames import ColumnTypes, to_ddl
from tickerloom.operators.ratio_inputs import BALANCE_ITEMS
from tickerloom.plans.context import Context
from tickerloom.settings import Settings
from tickerloom.sources import feeds
from tickerloom.templates import TemplateLine, Templates
from tickerloom.warehouse import tables

SETTINGS = Settings(run_date=date(2025, 11, 4))
ALL_FEEDS = [value for value in vars(feeds).values() if isinstance(value, feeds.Feed)]

_FUNDING_ITEMS = (
    "total_funding",
    "long_term_assets",
    "liabilities",
    "cash_and_equivalents",
)
_INCOME_SOURCES = {
    "net_revenue": "net_sales",
    "cogs": "cogs",
    "gross_profit": "gross_gain",
    "interest_expense": "loan_interest",
    "operating_profit": "operating_result",
    "pretax_profit": "profit_before_tax",
    "net_profit": "net_result",
    "parent_profit": "parent_share",
}


def _lines(
    statement_type: str, items: Iterable[str], first: int = 1
) -> list[TemplateLine]:
    return [
        TemplateLine(
            statement_type,
            ordinal,
            item,
            item,
            source_column=_INCOME_SOURCES.get(item, ""),
        )
        for ordinal, item in enumerate(items, first)
    ]


# Statement labels match their item names, except for "cost", which appears twice on the balance sheet.
TEMPLATE_LINES = [
    *_lines("balance", BALANCE_ITEMS),
    TemplateLine(
        "balance", len(BALANCE_ITEMS) + 1, "tangible_cost", "cost", occurrence=0
    ),
    TemplateLine(
        "balance", len(BALANCE_ITEMS) + 2, "leased_cost", "cost", occurrence=1
    ),
    *_lines("balance", _FUNDING_ITEMS, first=len(BALANCE_ITEMS) + 3),
    *_lines("income", _INCOME_SOURCES),
    *_lines(
        "cash_indirect",
        ["adjustments", "cfo", "cfi", "cff", "net_cash_flow", "closing_cash"],
    ),
    *_lines("cash_direct", ["sales_receipts", "cfo"]),
    TemplateLine("ratio", 1, "valuation", "Định giá", is_heading=True),
    TemplateLine("ratio", 2, "pe", "P/E"),
    TemplateLine("ratio", 3, "returns", "Sinh lời", is_heading=True),
    TemplateLine("ratio", 4, "roaa", "ROAA, %"),
]
TEMPLATES = Templates(TEMPLATE_LINES)

_DEFAULTS = {
    "status": 200,
    "fetched_at": datetime(2025, 11, 1, 9),
    "start_date": date(2025, 10, 24),
    "end_date": date(2025, 11, 4),
}


def create_arrow_table(
    columns: ColumnTypes | str, rows: Iterable[dict | tuple]
) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(columns if isinstance(columns, str) else to_ddl(columns))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def create_df(
    spark: SparkSession, columns: ColumnTypes | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else to_ddl(columns)
    )
    return spark.createDataFrame(create_arrow_table(columns, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def statement(*lines: tuple[str, dict]) -> str:
    """Build the JSON body of an annual statement from ``(label, {year: value})`` pairs."""
    return json.dumps(
        [
            {
                "name": name,
                "values": [{"year": y, "value": v} for y, v in values.items()],
            }
            for name, values in lines
        ]
    )


def make_annual_response(
    ticker: str | None, report_type: int, body: str | None, **overrides
) -> dict:
    return {
        "ticker": ticker,
        "report_type": report_type,
        "year": 2025,
        "quarter": 0,
        "data": body,
        **overrides,
    }


def make_quarterly_response(
    ticker: str,
    year: int | None,
    quarter_number: int | None,
    revenue: float = 1.0,
    **overrides,
) -> dict:
    body = json.dumps(
        [
            {
                "name": "net_revenue",
                "values": [{"year": year, "quarter": quarter_number, "value": revenue}],
            }
        ]
    )
    return {
        "ticker": ticker,
        "report_type": 2,
        "year": year,
        "quarter": quarter_number,
        "data": body,
        **overrides,
    }


def quote(day: str | None, close, **overrides) -> dict:
    prices = {
        "priceOpen": close,
        "priceHigh": close,
        "priceLow": close,
        "priceClose": close,
    }
    return {"date": day, **prices, "totalVolume": 100, **overrides}


def make_quote_response(
    ticker: str | None, request: str, *elements, **overrides
) -> dict:
    return {
        "ticker": ticker,
        "request": request,
        "data": json.dumps(elements),
        **overrides,
    }


def make_bar(ticker: str, day: str, close: float | None) -> dict:
    return {
        "ticker": ticker,
        "date": date.fromisoformat(day),
        **dict.fromkeys(("open", "high", "low", "close"), close),
    }


def make_tick(
    ticker: str | None, time: str | None, close: float | None, **overrides
) -> dict:
    return {
        "ticker": ticker,
        "time": time and datetime.fromisoformat(time),
        "close": close,
        **overrides,
    }


def get_explain_output(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Zero out a file but preserve its size and timestamps, so that only a job that opens it can fail."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class MarketFixture:
    """A test environment with an empty warehouse and a landing area seeded only with the line templates."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder / "landing"
        self._numbers = count(1)
        for feed in ALL_FEEDS:
            self.land(feed)
        self.land(feeds.LINE_TEMPLATES, *map(vars, TEMPLATE_LINES))
        self.context = Context.open(
            spark, str(self.folder), str(folder / "warehouse"), SETTINGS
        )
        self.warehouse = self.context.warehouse

    def land(self, feed: feeds.Feed, *rows: dict) -> None:
        """Write one Parquet file to a feed. Rows without an ``ingest_seq`` are numbered in the order given."""
        rows_with_defaults = [
            {**_DEFAULTS, "ingest_seq": next(self._numbers), **row} for row in rows
        ]
        folder = self.folder / f"{feed.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(feed.columns, rows_with_defaults),
            folder / f"{next(self._numbers)}.parquet",
        )

    def store(self, table: tables.Table, *rows: dict) -> None:
        with self.warehouse.change() as transaction:
            transaction.append(table, create_df(self.spark, table.columns, rows))

    def list_companies(self, *tickers: str) -> None:
        self.store(tables.COMPANIES, *[{"ticker": ticker} for ticker in tickers])

    def stored(self, table: tables.Table, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.warehouse.read(table), *columns)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL statement, replacing ``@`` with this fixture's namespace prefix."""
        catalog = self.warehouse.catalog or self.warehouse.attach(
            f"test_{uuid.uuid4().hex}_"
        )
        return self.spark.sql(query.replace("@", catalog.prefix))

    def folders(self, table: tables.Table) -> set[str]:
        return set(self.warehouse.snapshot().tables[table.name].folders)
