"""Definitions of all warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when

from tickerloom import templates
from tickerloom.functions import quoted
from tickerloom.operators.checks import (
    FOREIGN_KEY,
    PRIMARY_KEY,
    TEXT_LENGTH,
    YEAR_RANGE,
)
from tickerloom.operators.cleaning import RATIO_NAMES
from tickerloom.operators.frames import ColumnTypes
from tickerloom.operators.quotes import VERSION_MERGE_EXPRS

# Shard count for new tables partitioned by ticker. Each shard's file and task counts scale with its size.
SHARDS_SETTING = "spark.tickerloom.shards"
DEFAULT_SHARDS = 16
# Partition granularity for historical data in a new price table. Defaults to the first entry of PRICE_PERIODS.
PRICE_PERIOD_SETTING = "spark.tickerloom.pricePeriod"
PRICE_PERIODS = ("month", "week", "quarter", "year")


@dataclass(frozen=True)
class Table:
    """A table definition: schema, key, partitioning and constraints.

    ``label`` is the short name used in reports. ``partition_by`` is a SQL expression; a merge rewrites only the
    affected partitions. ``defaults`` are SQL expressions for columns missing from the input. ``row_check`` is a SQL
    predicate that every row must satisfy on write. ``rules`` are the constraints that can be enforced on the table.
    If ``combine`` is set, batches append row versions that are merged on read: readers apply these aggregate
    expressions, grouping by the remaining columns.
    """

    name: str
    label: str
    columns: ColumnTypes
    key: tuple[str, ...]
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    row_check: str | None = None
    rules: tuple[str, ...] = ()
    combine: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("key", "rules"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def namespace(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def home(self) -> str:
        """The table directory, relative to the warehouse root."""
        return f"{self.namespace}/{self.short_name}"

    def with_columns(self, columns: ColumnTypes) -> "Table":
        """Return a copy with ``columns`` added to the schema, overriding the types of any that already exist."""
        return replace(self, columns={**self.columns, **columns})

    def at_session_grain(self, spark: SparkSession, run_date: date) -> "Table":
        """Return a copy with the partition granularity resolved from the session config.

        Daily partitions start on the first day of the month before ``run_date``.
        """
        num_shards = int(spark.conf.get(SHARDS_SETTING, None) or DEFAULT_SHARDS)
        period = spark.conf.get(PRICE_PERIOD_SETTING, PRICE_PERIODS[0])
        if period not in PRICE_PERIODS:
            raise ValueError(
                f"{PRICE_PERIOD_SETTING} must be one of {', '.join(PRICE_PERIODS)}"
            )
        daily_from = (run_date.replace(day=1) - timedelta(days=1)).replace(day=1)
        partition_params = {
            "shards": num_shards,
            "period": period,
            "daily_from": daily_from,
        }
        return replace(
            self,
            partition_by=self.partition_by
            and self.partition_by.format(**partition_params),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """``rows`` with the table's columns and types, and then their own others. A row that fails the check raises."""
        input_columns = df.columns
        exprs = {
            name: (
                quoted(name)
                if name in input_columns
                else self.defaults.get(name, "NULL")
            )
            for name in self.columns
        }
        conformed_df = df.selectExpr(
            *[
                f"CAST({exprs[name]} AS {sql_type}) AS {quoted(name)}"
                for name, sql_type in self.columns.items()
            ],
            *[quoted(name) for name in input_columns if name not in self.columns],
        )
        if not self.row_check:
            return conformed_df
        # Run the check in a projection, since a filter could be pushed down to rows that are never written.
        error = raise_error(f"a row of {self.name} fails the check {self.row_check}")
        return conformed_df.withColumn(
            self.key[0], when(expr(self.row_check), col(self.key[0])).otherwise(error)
        )

    def combined(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions using the ``combine`` aggregates, grouping by the remaining columns."""
        grouped = versions_df.groupBy(
            *[name for name in self.columns if name not in self.combine]
        )
        return grouped.agg(
            *[expr(agg_expr).alias(name) for name, agg_expr in self.combine.items()]
        )


# Partition expression templates, resolved at table creation. Prices are partitioned by day so that a daily update
# rewrites only that day. History that predates the table is backfilled in bulk and uses coarser partitions.
TICKER_SHARD_EXPR = "pmod(xxhash64(ticker), {shards})"
PRICE_PARTITION_EXPR = "IF(date < DATE '{daily_from}', trunc(date, '{period}'), date)"

ANNUAL_RULES = (PRIMARY_KEY, FOREIGN_KEY, YEAR_RANGE)

_BAR_COLUMNS = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}


def _annual_table(name: str, label: str) -> Table:
    """Define a table with one row per ticker and year. ``row_seq`` increases in insertion order."""
    columns = {"row_seq": "bigint", "ticker": "string", "year": "int"}
    return Table(name, label, columns, ("ticker", "year"), rules=ANNUAL_RULES)


COMPANIES = Table(
    "analysis_data.companies_list",
    "companies",
    {"ticker": "string", "company_name": "string", "industry_name": "string"},
    key=("ticker",),
    row_check="ticker IS NOT NULL",
    rules=(PRIMARY_KEY, TEXT_LENGTH),
)

# Statement table schemas are extended with one column per template item on first write.
BALANCE = _annual_table("raw.balance_sheet", templates.BALANCE)
INCOME = _annual_table("raw.income_statement", templates.INCOME)
CASH_INDIRECT = _annual_table("raw.cash_flow_indirect", templates.CASH_INDIRECT)
CASH_DIRECT = _annual_table("raw.cash_flow_direct", templates.CASH_DIRECT)
RATIOS = _annual_table("raw.financial_ratio", templates.RATIO).with_columns(
    dict.fromkeys(RATIO_NAMES, "double")
)

QUARTERLY = Table(
    "raw.ic_quarter",
    "quarterly",
    {
        "ticker": "string",
        "year": "int",
        "quarter": "int",
        "data": "string",
        "inserted_at": "timestamp_ntz",
    },
    key=("ticker", "year", "quarter"),
    partition_by="year",
    defaults={"inserted_at": "localtimestamp()"},
    row_check="ticker IS NOT NULL AND year IS NOT NULL AND quarter BETWEEN 1 AND 4",
    rules=(PRIMARY_KEY, FOREIGN_KEY, YEAR_RANGE, TEXT_LENGTH),
)
PRICES = Table(
    "raw.daily_price_history",
    "daily_prices",
    {"ticker": "string", **_BAR_COLUMNS, "date": "date"},
    key=("ticker", "date"),
    partition_by=PRICE_PARTITION_EXPR,
    row_check="ticker IS NOT NULL AND date IS NOT NULL",
    rules=(PRIMARY_KEY, FOREIGN_KEY, TEXT_LENGTH),
)
# The price table with the daily jobs' lineage columns. ``ingest_seq`` is the latest response applied to a bar, and
# ``opened_by`` is the poll that supplied its open, high and low. Each is null for bars loaded by other means.
PRICES_WITH_LINEAGE = PRICES.with_columns(
    {"ingest_seq": "bigint", "opened_by": "bigint"}
)

CASH_FLOW_TABLES = (CASH_INDIRECT, CASH_DIRECT)
STATEMENT_TABLES = (BALANCE, INCOME, *CASH_FLOW_TABLES)
ANNUAL_TABLES = (*STATEMENT_TABLES, RATIOS)
FACT_TABLES = (*ANNUAL_TABLES, QUARTERLY, PRICES)
CORE_TABLES = (COMPANIES, *FACT_TABLES)

# The latest price document per ticker and batch. Versions are merged on read.
PRICE_DOCUMENTS = Table(
    "raw.daily_price_documents",
    "price_documents",
    {
        "ticker": "string",
        "data": "string",
        "inserted_at": "timestamp_ntz",
        "versions": "bigint",
        "first_seq": "bigint",
        "last_seq": "bigint",
    },
    key=("ticker", "last_seq"),
    combine=VERSION_MERGE_EXPRS,
)


def applied_responses_table(job: str) -> Table:
    """Define the table that tracks a job's processed responses so they are not parsed again."""
    return Table(
        f"ops.applied_by_{job}",
        f"applied_by_{job}",
        {"ingest_seq": "bigint"},
        key=("ingest_seq",),
    )


def files_read(job: str) -> Table:
    """Define the table of landing files processed by a price job, with the ``origin`` of the target price table."""
    columns = {
        "file": "string",
        "size": "bigint",
        "modified": "timestamp",
        "origin": "string",
    }
    return Table(
        f"ops.files_read_by_{job}", f"files_read_by_{job}", columns, key=("file",)
    )


def waiting_bars(job: str) -> Table:
    """Define the table of pending bars that a price job has read but could not yet apply."""
    columns = {**PRICES.columns, "ingest_seq": "bigint", "position": "int"}
    return Table(
        f"ops.waiting_for_{job}",
        f"waiting_for_{job}",
        columns,
        key=("ticker", "date", "ingest_seq"),
    )


def failed_tickers(job: str) -> Table:
    """Define the table of tickers that failed to load in a job's last run. One table per job avoids write conflicts."""
    columns = {
        "ticker": "string",
        "problem": "string",
        "error": "string",
        "run_date": "date",
    }
    return Table(
        f"ops.failures_of_{job}", f"failures_of_{job}", columns, key=("ticker",)
    )


def _failed_responses_table(name: str) -> Table:
    response_columns = {
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "data": "string",
    }
    columns = {
        "ingest_seq": "bigint",
        "ticker": "string",
        "problem": "string",
        **response_columns,
    }
    return Table(f"ops.{name}", name, columns, key=("ingest_seq",))


# Records that failed to load, retained for troubleshooting.
FAILED_STATEMENT_RESPONSES = _failed_responses_table("failed_statement_responses")
FAILED_QUOTE_RESPONSES = _failed_responses_table("failed_quote_responses")
FAILURE_REPORT = Table(
    "ops.failure_report",
    "failure_report",
    {
        "feed": "string",
        "ingest_seq": "bigint",
        "ticker": "string",
        "reason": "string",
        "recovered": "boolean",
    },
    key=("feed", "ingest_seq"),
)
UNDATED_QUOTES = Table(
    "ops.undated_quotes",
    "undated_quotes",
    {"ingest_seq": "bigint", "position": "int", "ticker": "string", "quote": "string"},
    key=("ingest_seq", "position"),
)
REJECTED_LISTING = Table(
    "ops.rejected_listing",
    "rejected_listing",
    {"ingest_seq": "bigint", **COMPANIES.columns, "problem": "string"},
    key=("ingest_seq",),
)
REJECTED_INSERTS = Table(
    "ops.refused_inserts",
    "refused_inserts",
    {
        "table_name": "string",
        "ingest_seq": "bigint",
        "ticker": "string",
        "outcome": "string",
    },
    key=("table_name", "ingest_seq"),
)
REJECTED_SQL_ROWS = Table(
    "ops.refused_sql_rows",
    "refused_sql_rows",
    {
        "file": "string",
        "row_index": "bigint",
        "table_name": "string",
        "outcome": "string",
        "content": "string",
    },
    key=("file", "row_index"),
)
RULE_VIOLATIONS = Table(
    "ops.rule_violations",
    "rule_violations",
    {
        "table_name": "string",
        "rule": "string",
        "ticker": "string",
        "year": "int",
        "row_seq": "bigint",
    },
    key=("table_name", "rule", "ticker", "year", "row_seq"),
)
