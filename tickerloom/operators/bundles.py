"""Convert statements and prices to and from the human-readable export layout.

A bundle row has a ``section``, a template line's ``ordinal`` and ``label``, and its ``period`` as a string. A ratio
report has one row per ticker and display label, and one column per year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_format,
    expr,
    format_string,
    isnotnull,
    lit,
    map_from_entries,
    raise_error,
    struct,
    substring,
    when,
    xxhash64,
)

from tickerloom.functions import quoted
from tickerloom.functions.dates import EXPORT_DATE_FORMAT, parse_export_date
from tickerloom.functions.numbers import parse_year
from tickerloom.functions.text import strip_white_space
from tickerloom.operators.frames import union_all
from tickerloom.operators.prices import BAR_KEY, BAR_VALUES
from tickerloom.templates import (
    CASH_DIRECT,
    CASH_FLOWS,
    CASH_INDIRECT,
    RATIO,
    Templates,
)

CASH_FLOW_SECTION = "cash_flow"
PRICE_SECTION = "prices"

BUNDLE_KEY = ("ticker", "section", "ordinal", "period")
BUNDLE_COLUMNS = {
    **{
        "ticker": "string",
        "section": "string",
        "ordinal": "int",
        "period": "string",
        "label": "string",
    },
    **dict.fromkeys(("value", "open", "high", "low", "close"), "double"),
    "volume": "bigint",
}


def to_sections(sheets_and_bars_df: DataFrame, templates: Templates) -> DataFrame:
    """Convert a union of sheets and price bars to bundle rows: one per template line, or per bar (null statement)."""
    section = when(col("statement").isin(*CASH_FLOWS), CASH_FLOW_SECTION).otherwise(
        col("statement")
    )
    return sheets_and_bars_df.select(
        "*", templates.explode_lines(keep_others=True)
    ).select(
        "ticker",
        coalesce(section, lit(PRICE_SECTION)).alias("section"),
        coalesce("ordinal", lit(0)).alias("ordinal"),
        coalesce(
            col("year").cast("string"), date_format("date", EXPORT_DATE_FORMAT)
        ).alias("period"),
        "label",
        expr("amounts[ordinal] AS value"),
        *BAR_VALUES,
    )


def from_sections(bundles_df: DataFrame, templates: Templates) -> DataFrame:
    """Parse each bundle row into a typed row with a ``table_name`` and either an ``item`` and ``year`` or a ``date``.

    The cash flow method (direct or indirect) is inferred from the section's labels. An unparseable period or unknown
    line fails the read.
    """
    period = strip_white_space("period")
    bar_date = _raise_if_null(parse_export_date(period), "date")
    bars_df = bundles_df.filter(col("section") == PRICE_SECTION).withColumn(
        "date", bar_date
    )
    bars_df = bars_df.select(
        *BAR_KEY,
        col("section").alias("table_name"),
        F.year("date").alias("year"),
        *BAR_VALUES,
    )

    def resolve_item(statement: Column) -> Column:
        return templates.item_at(statement, col("ordinal"), strip_white_space("label"))

    section_window = Window.partitionBy("ticker", "section")
    direct_count, indirect_count = (
        count(resolve_item(lit(name))).over(section_window)
        for name in (CASH_DIRECT, CASH_INDIRECT)
    )
    cash_flows_df = bundles_df.filter(col("section") == CASH_FLOW_SECTION)
    other_sections_df = bundles_df.filter(
        ~coalesce(col("section").isin(CASH_FLOW_SECTION, PRICE_SECTION), lit(False))
    )
    lines_df = other_sections_df.withColumn("table_name", col("section")).unionByName(
        cash_flows_df.withColumn(
            "table_name",
            when(direct_count > indirect_count, CASH_DIRECT).otherwise(CASH_INDIRECT),
        )
    )
    item = _raise_if_null(resolve_item(col("table_name")), "line")
    year = _raise_if_null(parse_year(period), "year")
    lines_df = lines_df.select(
        "ticker", "table_name", item.alias("item"), year.alias("year"), "value"
    )
    return union_all([lines_df, bars_df]).select(
        "ticker", "table_name", "item", "year", "date", "value", *BAR_VALUES
    )


def block_id() -> Column:
    """Return a hash that identifies the block of bundle rows with the same ticker, section and year."""
    return xxhash64("ticker", "section", substring("period", -4, 4))


def find_changed_blocks(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ``block`` whose row count or sum of 128-bit row hashes differs. Only aggregates are shuffled."""
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = expr(
        " + ".join(
            f"IF({name} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(BUNDLE_COLUMNS)
        )
    )
    hashes = [
        xxhash64(lit(name), null_mask, *BUNDLE_COLUMNS).alias(name)
        for name in ("one", "two")
    ]
    sides = (old_df, -1), (new_df, 1)
    signed_df = union_all(
        df.select(block_id().alias("block"), lit(sign).alias("sign"), *hashes)
        for df, sign in sides
    )
    checksum_terms = [
        "1",
        *(
            f"{name} {bit_op}"
            for name in ("one", "two")
            for bit_op in (">> 32", f"& {(1 << 32) - 1}")
        ),
    ]
    has_changed = expr(
        " OR ".join(f"sum(sign * ({term})) <> 0" for term in checksum_terms)
    )
    return (
        signed_df.groupBy("block")
        .agg(has_changed.alias("differs"))
        .filter("differs")
        .select("block")
    )


def diff_bundles(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and changed bundle rows with their old and new label and value (close for prices).

    A difference in any column counts as a change. The comparison is null-safe.
    """
    payload = struct(*[name for name in BUNDLE_COLUMNS if name not in BUNDLE_KEY])
    old_payload_df, new_payload_df = (
        df.select(*BUNDLE_KEY, payload.alias(side))
        for df, side in ((old_df, "old"), (new_df, "new"))
    )
    return (
        old_payload_df.join(new_payload_df, list(BUNDLE_KEY), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *BUNDLE_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *("old.label AS old_label", "new.label AS new_label"),
            f"IF(section = '{PRICE_SECTION}', old.close, old.value) AS old_value",
            f"IF(section = '{PRICE_SECTION}', new.close, new.value) AS new_value",
        )
    )


def pivot_ratio_reports(reports_df: DataFrame, templates: Templates) -> DataFrame:
    """Pivot reports to one column per ratio and one row per ticker and year that has any ratio.

    Lines are matched by label only, and headings are skipped. A value with an unknown label, or conflicting values for
    the same cell, fail the read.
    """
    year_columns = [
        quoted(name) for name in reports_df.columns if name not in ("ticker", "label")
    ]
    items_df = (
        templates.lookup(reports_df.sparkSession)
        .filter(col("statement") == RATIO)
        .select("label", "item")
    )
    ratio_names = [line.item for line in templates.lines(RATIO) if not line.is_heading]
    unpivoted_df = (
        reports_df.withColumn("label", strip_white_space("label"))
        .join(items_df, "label", "left")
        .unpivot(["ticker", "label", "item"], year_columns, "year", "value")
        .filter(isnotnull("value") & coalesce(col("item").isin(ratio_names), lit(True)))
    )
    item = coalesce(
        "item",
        raise_error(format_string("unknown ratio label %s for %s", "label", "ticker")),
    )
    values_by_item = map_from_entries(collect_set(struct(item, "value")))
    grouped_df = unpivoted_df.groupBy(
        "ticker", col("year").cast("int").alias("year")
    ).agg(values_by_item.alias("by_item"))
    return grouped_df.select(
        "ticker", "year", *[col("by_item")[name].alias(name) for name in ratio_names]
    )


def _raise_if_null(value: Column, field_name: str) -> Column:
    message_format = f"unreadable {field_name} in %s of %s: line %s, period %s"
    error_message = format_string(
        message_format, "section", "ticker", "label", "period"
    )
    return coalesce(value, raise_error(error_message))
