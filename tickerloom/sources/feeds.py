"""Explicit schemas for the landed feeds. Schemas are never inferred from files.

``ingest_seq`` is the ingestion order of a feed's rows. A redelivered row has the same ``ingest_seq``.
"""

from dataclasses import dataclass

from tickerloom.operators.frames import ColumnTypes
from tickerloom.operators.wide_feeds import SELECTED_VENDOR_METRICS


@dataclass(frozen=True)
class Feed:
    """The name and schema of a feed in the landing area."""

    name: str
    columns: ColumnTypes

    @property
    def has_documents(self) -> bool:
        """Whether the feed's rows contain response bodies."""
        return "data" in self.columns


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


_RESPONSE_COLUMNS = {"fetched_at": "timestamp_ntz", "status": "int", "data": "string"}

LISTING = Feed(
    "listing",
    {
        "ingest_seq": "bigint",
        **_columns_of_type(
            "string", "symbol organ_name icb_name2 icb_name3 icb_name4 com_type_code"
        ),
        **_columns_of_type("string", "icb_code1 icb_code2 icb_code3 icb_code4"),
    },
)
EXCHANGE_MEMBERS = Feed("exchange_members", {"exchange": "string", "symbol": "string"})
STATEMENT_RESPONSES = Feed(
    "statement_payloads",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "report_type": "int",
        "year": "int",
        "quarter": "int",
        **_RESPONSE_COLUMNS,
    },
)
QUOTE_RESPONSES = Feed(
    "quote_payloads",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "request": "string",
        **_columns_of_type("date", "start_date end_date"),
        **_RESPONSE_COLUMNS,
    },
)
INCOME_WIDE = Feed(
    "income_wide",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "year": "int",
        **_columns_of_type(
            "double",
            """
            gross_revenue revenue_deductions net_sales cogs gross_gain finance_receipts financial_expense loan_interest
            associates_result selling_expense admin_expense operating_result other_income other_charges other_profit
            profit_before_tax current_tax deferred_tax net_result minority_share parent_share
            revenue_change revenue_headline profit_headline profit_change joint_venture_result
            """,
        ),
    },
)
VENDOR_RATIOS = Feed(
    "vendor_ratios",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "year": "int",
        "period": "int",
        **dict.fromkeys(SELECTED_VENDOR_METRICS, "double"),
        **_columns_of_type(
            "double",
            """
            cash_cycle cash_ratio ebit_bn ebitda_bn liabilities_to_equity price_to_cash_flow shares_mn
            fixed_assets_to_equity dividend_yield fixed_asset_turnover equity_to_charter market_cap_bn leverage
            pb pe ps eps bvps dpo interest_cover quick_ratio roic ebit_margin roa roe
            """,
        ),
    },
)
PRICE_FEED = Feed(
    "price_feed",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "time": "timestamp_ntz",
        **_columns_of_type("double", "open high low close"),
        "volume": "bigint",
    },
)
LINE_TEMPLATES = Feed(
    "line_templates",
    {
        "statement": "string",
        "ordinal": "int",
        "item": "string",
        "label": "string",
        "occurrence": "int",
        "is_heading": "boolean",
        "source_column": "string",
    },
)
