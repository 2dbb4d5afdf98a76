"""Integrity checks. Parquet has no constraints, so each check is a query that returns the violations."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tickerloom.functions import all_matching_labels
from tickerloom.functions.numbers import is_digits, parse_year, within
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.frames import salted_join, union_tagged

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
YEAR_RANGE = "year_range"
YEAR_UNREADABLE = "year_unreadable"
QUARTER_RANGE = "quarter_range"
TEXT_LENGTH = "text_length"

VALID_QUARTERS = range(1, 5)
# Maximum length, in code points, of any stored column with one of these names.
LENGTH_LIMITS = {"ticker": 10, "company_name": 300, "industry_name": 200}


class RuleViolationError(Exception):
    """Raised when a table violates an integrity rule. If raised during a write, none of that write was published."""


def find_invalid_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with a null column (``null_key``) or multiple rows (``duplicate``), with their ``row_count``."""
    has_null_sql = " OR ".join(f"{name} IS NULL" for name in key)
    return (
        rows.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(f"{has_null_sql} OR row_count > 1")
        .selectExpr("*", f"IF({has_null_sql}, 'null_key', 'duplicate') AS problem")
    )


def find_orphans(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` whose ticker has no exact match in ``companies``, with their ``row_count``.

    Rows with a null ticker are not orphans. ``fixable`` is true if the ticker matches a company after normalization.
    """
    counts_df = (
        rows.filter("ticker IS NOT NULL")
        .groupBy(*rows.columns)
        .agg(count("*").alias("row_count"))
    )
    normalized_tickers_df = companies.select(
        normalize_ticker("ticker").alias("company")
    ).distinct()
    return (
        counts_df.join(companies.select("ticker"), "ticker", "left_anti")
        .join(
            normalized_tickers_df, normalize_ticker("ticker") == col("company"), "left"
        )
        .select(*counts_df.columns, isnotnull("company").alias("fixable"))
    )


def find_out_of_range_periods(rows: DataFrame, years: range) -> DataFrame:
    """Return one row per ``year`` (string or numeric) or ``quarter`` that violates a ``rule``, with the value ``found``.

    Null periods are not violations.
    """
    if dict(rows.dtypes)["year"] == "string":
        in_range = coalesce(within(parse_year("year"), years), lit(False))
        rules = {
            YEAR_UNREADABLE: ~is_digits("year"),
            YEAR_RANGE: is_digits("year") & ~in_range,
        }
    else:
        rules = {YEAR_RANGE: ~within("year", years)}
    invalid_value = col("year").cast("string")
    if "quarter" in rows.columns:
        rules[QUARTER_RANGE] = ~within("quarter", VALID_QUARTERS)
        invalid_value = when(
            col("rule") == QUARTER_RANGE, col("quarter").cast("string")
        ).otherwise(invalid_value)
    return rows.withColumn("rule", explode(all_matching_labels(rules))).withColumn(
        "found", invalid_value
    )


def find_invalid_values(
    feed_df: DataFrame,
    required_columns: Collection[str],
    length_limits: Mapping[str, int],
) -> DataFrame:
    """Find feed values a table would reject: nulls in ``required_columns`` and strings over their code point limit."""
    checks = [(name, "required", f"{name} IS NULL") for name in required_columns]
    checks += [
        (name, "too_long", f"length({name}) > {limit}")
        for name, limit in length_limits.items()
    ]
    stack_args = ", ".join(
        f"{name!r}, {rule!r}, length(string({name})), {predicate}"
        for name, rule, predicate in checks
    )
    return (
        feed_df.filter(" OR ".join(predicate for _, _, predicate in checks))
        .selectExpr(
            "ingest_seq",
            f"stack({len(checks)}, {stack_args}) AS (column_name, rule, chars, broken)",
        )
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def find_rule_violations(
    rows: DataFrame, key: Sequence[str], companies: DataFrame, years: range
) -> DataFrame:
    """Return each row once per ``rule`` it violates: primary ``key``, foreign key to ``companies`` or year range."""
    key_struct = struct(*key).alias("whole_key")
    keyed_df = rows.select("*", key_struct)
    spread_by = rows.columns
    invalid_keys_df = find_invalid_keys(rows, key).select(
        key_struct, col("row_count").alias("count")
    )
    orphan_tickers_df = (
        rows.groupBy("ticker").count().dropna().join(companies, "ticker", "left_anti")
    )
    violations_by_rule = {
        PRIMARY_KEY: salted_join(
            keyed_df,
            invalid_keys_df,
            "whole_key",
            "left_semi",
            spread_by,
            sizes=invalid_keys_df,
        ),
        FOREIGN_KEY: salted_join(
            rows,
            orphan_tickers_df,
            "ticker",
            "left_semi",
            spread_by,
            sizes=orphan_tickers_df,
        ),
        YEAR_RANGE: rows.filter(~within("year", years)),
    }
    return union_tagged(
        "rule",
        {rule: df.select(*rows.columns) for rule, df in violations_by_rule.items()},
    )


def exceeds_length_limits(df: DataFrame) -> Column:
    """Return a predicate that is true if any column exceeds its limit in ``LENGTH_LIMITS``."""
    limits = {
        name: limit for name, limit in LENGTH_LIMITS.items() if name in df.columns
    }
    return expr(
        " OR ".join(f"length({name}) > {limit}" for name, limit in limits.items())
    )


def find_violating_tickers(
    rows: DataFrame, rules: Collection[str], companies: DataFrame, years: range
) -> DataFrame:
    """Return each ticker with a row that violates the foreign key or year range, with the first such ``problem``.

    Each is checked only if listed in ``rules``. ``error`` holds a human-readable message.
    """
    invalid_year = (
        when(~within("year", years), col("year"))
        if YEAR_RANGE in rules
        else lit(None).cast("int")
    )
    tickers_df = rows.groupBy("ticker").agg(F.min(invalid_year).alias("bad_year"))
    joined_df = tickers_df.join(
        companies.selectExpr("ticker", "true AS is_company").distinct(),
        "ticker",
        "left",
    )
    is_orphan = isnull("is_company") & (FOREIGN_KEY in rules)
    year_error = format_string(
        f"the year %d is outside {years.start} to {years.stop - 1}", "bad_year"
    )
    return joined_df.filter(is_orphan | isnotnull("bad_year")).select(
        "ticker",
        when(is_orphan, FOREIGN_KEY).otherwise(YEAR_RANGE).alias("problem"),
        when(is_orphan, "no company is spelled exactly so")
        .otherwise(year_error)
        .alias("error"),
    )


def require_rules(
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    rules: Collection[str],
    companies: DataFrame,
    years: range,
    others: DataFrame | None = None,
) -> None:
    """Raise ``RuleViolationError``, with an example, if ``rows`` of the table ``name`` violate any of ``rules``.

    ``others`` holds the table's remaining rows. They are not revalidated, only checked for key conflicts with ``rows``.
    """
    keys_df = rows.select(*key)
    conflicting_keys_df = (
        keys_df.limit(0)
        if others is None
        else others.select(*key).join(keys_df, list(key), "left_semi")
    )
    checks_by_rule = {
        PRIMARY_KEY: lambda: find_invalid_keys(keys_df.union(conflicting_keys_df), key),
        FOREIGN_KEY: lambda: keys_df.select("ticker")
        .distinct()
        .dropna()
        .join(companies, "ticker", "left_anti"),
        YEAR_RANGE: lambda: find_out_of_range_periods(keys_df, years),
        TEXT_LENGTH: lambda: rows.filter(exceeds_length_limits(rows)).select(*key),
    }
    examples_by_rule = {
        rule: checks_by_rule[rule]().selectExpr("to_json(struct(*)) AS example")
        for rule in rules
    }
    if (
        violation := union_tagged("rule", examples_by_rule)
        .agg(F.min(struct("rule", "example")))
        .first()[0]
    ):
        raise RuleViolationError(
            f"{name} breaks {violation.rule}, for example at {violation.example}"
        )
