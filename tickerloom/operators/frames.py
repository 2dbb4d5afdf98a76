"""General DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from tickerloom.functions import quoted

ColumnTypes = Mapping[str, str]
"""A schema as an ordered mapping of column names to SQL types."""

NUM_SALTS = 64
ROWS_PER_SALT = 100_000
# Maximum number of hot keys to broadcast. Any key beyond the limit holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000

# Force Spark to push a Bloom filter built from a join's smaller side into the other side's scan, regardless of size.
# The filter is 8 MB. Its false positive rate is about 2% at eight million keys and higher beyond; the join stays exact.
RUNTIME_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "4g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(8 * 8 << 20),
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format a schema as a DDL string for DataFrame readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def empty_frame(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns_sql} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_column: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs_by_name.items()
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row, at this point in the plan.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter, parsing a document
    once per copy. A generator acts as an optimization barrier, and exploding a one-element array preserves the rows.
    """
    return rows.withColumn(name, explode(array(value)))


def ensure_min_parallelism(documents: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition ``documents`` if their source ``scan_df`` has fewer partitions than the cluster has cores.

    JSON bodies compress about 20x, so even a few input splits can take minutes to parse. A large feed is not shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() < num_cores
        else documents
    )


def salt(spread_by: Sequence[str], salts: int = NUM_SALTS) -> Column:
    """Return a hash-based salt in ``[0, salts)``. It splits a hot key only if ``spread_by`` varies among its rows."""
    return pmod(F.hash(*spread_by), lit(salts))


def salt_join_sides(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join, scaling the number of salts per key with its count in ``rows``.

    Null keys are salted too. Only the ``lookup_df`` rows of hot keys are replicated, and the ``spread_by`` columns must
    vary among the rows of such a key. ``sizes`` holds each key's row ``count``; without it, ``rows`` is scanned again.
    """
    bucket_size = rows_per_salt or ROWS_PER_SALT
    key_struct = struct(*keys)
    skewed_keys_df = (rows.groupBy(*keys).count() if sizes is None else sizes).filter(
        col("count") > bucket_size
    )
    hot_keys_df = skewed_keys_df.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    hot_keys_df = broadcast(
        hot_keys_df.select(
            key_struct.alias("hot_key"), ceil(col("count") / bucket_size).alias("salts")
        )
    )
    num_salts = coalesce("salts", lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, key_struct == col("hot_key"), "left")
            .withColumn("salt", salt_expr)
            .drop("hot_key", "salts")
        )

    return with_salt(rows, pmod(F.hash(*spread_by), num_salts)), with_salt(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | list[str],
    how: str,
    spread_by: Sequence[str],
    **salt_options,
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` with one row per key, spreading hot keys across tasks via ``salt_join_sides``."""
    keys = [key] if isinstance(key, str) else key
    salted_df, replicated_lookup_df = salt_join_sides(
        rows, lookup_df, keys, spread_by, **salt_options
    )
    return salted_df.join(replicated_lookup_df, [*keys, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    is_small: bool,
) -> DataFrame:
    """Join without skew: broadcast ``lookup_df`` if the caller has determined it is small, else use a salted join."""
    return (
        rows.join(broadcast(lookup_df), key, how)
        if is_small
        else salted_join(rows, lookup_df, key, how, spread_by)
    )
