"""Ticker operators for building the company universe and finding each loader's pending tickers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    length,
    lit,
)

from tickerloom.functions import first_matching_label
from tickerloom.functions.text import has_content, normalize_ticker
from tickerloom.operators.checks import LENGTH_LIMITS
from tickerloom.operators.frames import union_all, union_tagged
from tickerloom.operators.merge import keep_last

# Listing columns mapped to their names in the companies table, and the maximum length of each.
LISTING_COLUMNS = {
    "symbol": "ticker",
    "organ_name": "company_name",
    "icb_name3": "industry_name",
}
LISTING_LENGTH_LIMITS = {
    source: LENGTH_LIMITS[name] for source, name in LISTING_COLUMNS.items()
}

# Tickers have at most ten characters, so this limit caps a broadcast at a few dozen megabytes.
MAX_BROADCAST_TICKERS = 500_000


def with_normalized_ticker(df: DataFrame, column: str = "ticker") -> DataFrame:
    """Normalize a ticker column for use as a join key and drop rows where it is blank."""
    return df.filter(has_content(column)).withColumn(column, normalize_ticker(column))


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct normalized tickers in ``df``."""
    return with_normalized_ticker(df.select("ticker")).distinct()


def filter_by_tickers(df: DataFrame, tickers: DataFrame | None) -> DataFrame:
    """Filter ``df`` to the given tickers, or return it unchanged if ``tickers`` is None.

    Apply this after reducing a feed to one row per key, so that a hot ticker cannot skew the join. Spark can still prune
    most other tickers at the scan with a runtime Bloom filter, which it only builds from a join side with a predicate.
    """
    return (
        df
        if tickers is None
        else df.join(tickers.filter("ticker >= ''"), "ticker", "left_semi")
    )


def find_missing_tickers(companies: DataFrame, *loaded_tables: DataFrame) -> DataFrame:
    """Return the company tickers that appear in none of the ``loaded_tables``."""
    raw_tickers = union_all(
        table.select("ticker") for table in loaded_tables
    ).distinct()
    return distinct_tickers(companies).join(
        with_normalized_ticker(raw_tickers), "ticker", "left_anti"
    )


def find_pending_by_loader(
    companies: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the companies missing from each loader's target table, with that loader's pending and loaded counts."""
    tables = {**targets, "companies": companies}
    raw_tickers = union_tagged(
        "source", {name: df.select("ticker") for name, df in tables.items()}
    ).distinct()
    ticker_sources = (
        with_normalized_ticker(raw_tickers)
        .groupBy("ticker")
        .agg(collect_set("source").alias("sources"))
    )
    load_status = ticker_sources.select(
        "*", explode(lit(list(targets))).alias("loader")
    ).selectExpr(
        "loader",
        "ticker",
        "array_contains(sources, loader) AS loaded",
        "array_contains(sources, 'companies') AND NOT array_contains(sources, loader) AS pending",
    )
    loader_counts = load_status.groupBy("loader").agg(
        count_if("pending").alias("pending_count"),
        count_if("loaded").alias("loaded_count"),
    )
    return (
        load_status.filter("pending")
        .select("loader", "ticker")
        .join(broadcast(loader_counts), "loader")
    )


def get_exchange_tickers(members: DataFrame, exchanges: Sequence[str]) -> DataFrame:
    """Return the distinct tickers listed on any of the given exchanges."""
    return (
        members.filter(col("exchange").isin(*exchanges))
        .select(normalize_ticker("symbol").alias("ticker"))
        .distinct()
    )


def filter_eligible_listing(
    listing: DataFrame, listed_tickers: DataFrame, excluded_types: Sequence[str]
) -> DataFrame:
    """Filter the listing to ``listed_tickers`` whose company type is null or not excluded.

    ``problem`` identifies the first column that exceeds its length limit, and is null for valid rows.
    """
    is_excluded = coalesce(col("com_type_code").isin(*excluded_types), lit(False))
    length_checks = {
        f"{name}_too_long": length(name) > limit
        for name, limit in LISTING_LENGTH_LIMITS.items()
    }
    candidates = with_normalized_ticker(listing.filter(~is_excluded), "symbol").select(
        "ingest_seq",
        *[col(source).alias(name) for source, name in LISTING_COLUMNS.items()],
        first_matching_label(length_checks).alias("problem"),
    )
    latest_valid = keep_last(candidates.filter("problem IS NULL"), ["ticker"])
    rejected = candidates.filter("problem IS NOT NULL").distinct()
    return filter_by_tickers(latest_valid.unionByName(rejected), listed_tickers)


def find_delisted_companies(
    companies: DataFrame, listed_tickers: DataFrame
) -> DataFrame:
    """Return the company tickers missing from ``listed_tickers``, as stored rather than normalized."""
    symbols = listed_tickers.withColumnRenamed("ticker", "symbol")
    return companies.select("ticker").join(
        symbols, normalize_ticker("ticker") == col("symbol"), "left_anti"
    )
