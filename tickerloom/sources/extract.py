"""Read a warehouse extract: the tables of an existing warehouse, exported as four flat Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.functions import quoted
from tickerloom.operators.frames import empty_frame
from tickerloom.sources.feeds import Feed
from tickerloom.sources.landing import LandingArea
from tickerloom.warehouse.tables import (
    COMPANIES,
    PRICES,
    RATIOS,
    STATEMENT_TABLES,
    Table,
)

# Years are strings until the table is cleaned. ``amounts`` has one element per template line, in template order.
_STORED_STATEMENTS_FEED = Feed(
    "stored_statements",
    {
        "row_seq": "bigint",
        "statement": "string",
        "ticker": "string",
        "year": "string",
        "amounts": "array<double>",
    },
)
_DUMP_FEEDS = {
    COMPANIES.name: Feed("companies", COMPANIES.columns),
    PRICES.name: Feed("daily_prices", PRICES.columns),
    RATIOS.name: Feed("stored_ratios", {**RATIOS.columns, "year": "string"}),
    **{table.name: _STORED_STATEMENTS_FEED for table in STATEMENT_TABLES},
}


class ExtractReader:
    """Reads table dumps from a directory and maps them to the warehouse schemas."""

    def __init__(self, folder: LandingArea):
        self._folder = folder

    def exists(self, table: Table) -> bool:
        return table.name in _DUMP_FEEDS and bool(
            self._folder.formats_of(_DUMP_FEEDS[table.name])
        )

    def read(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table, optionally selecting ``columns``. Return an empty DataFrame if it is not in the extract."""
        if not self.exists(table):
            return empty_frame(self._folder.spark, table.columns).select(
                *columns or "*"
            )
        df = self._folder.scan(_DUMP_FEEDS[table.name])
        if _DUMP_FEEDS[table.name] == _STORED_STATEMENTS_FEED:
            needs_items = not columns or not set(columns).issubset(
                _STORED_STATEMENTS_FEED.columns
            )
            items = self._folder.templates.items(table.label) if needs_items else []
            amount_exprs = [
                f"get(amounts, {index}) AS {quoted(item)}"
                for index, item in enumerate(items)
            ]
            df = df.filter(col("statement") == table.label).selectExpr(
                "row_seq", *table.key, *amount_exprs
            )
        missing_columns = {
            name: lit(None).cast(sql_type)
            for name, sql_type in table.columns.items()
            if name not in df.columns
        }
        df = df.withColumns(missing_columns) if missing_columns else df
        return df.select(*columns) if columns else df
