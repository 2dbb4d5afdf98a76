"""Skew-aware joins and splits for data in which a single key or id may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from tickerloom.runtime import materialize

ROWS_PER_SALT = 1000
# Maximum number of keys to broadcast. Any key outside the top keys accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key in ``rows`` in proportion to its row count.

    Only the ``lookup`` rows of hot keys are replicated, once per salt. The ``spread_by`` columns must vary within a
    key. ``sizes`` holds the row ``count`` per key; if omitted, it is computed with an extra scan of ``rows``.
    Rows with a null key never match, so they can go to any partition.
    """
    sizes = rows.groupBy(*key).count() if sizes is None else sizes
    top_keys = _get_top_keys(sizes.filter(col("count") > ROWS_PER_SALT), key)
    salt_count = ceil(col("count") / ROWS_PER_SALT).cast("int").alias("salts")
    hot_keys = materialize(top_keys.select(*key, salt_count), "hot-keys")
    if hot_keys.isEmpty():
        return rows.join(lookup, [*key], how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), [*key], "left").fillna({"salts": 1})

    has_key = least(lit(True), *map(isnotnull, key))
    row_hash = F.hash(*spread_by)
    salted = with_salt_count(rows).withColumn(
        "salt", when(has_key, pmod(row_hash, "salts")).otherwise(row_hash)
    )
    replicated = with_salt_count(lookup).withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*key, "salt"], how)
        .drop("salt")
    )


def shared_ids(rows: DataFrame) -> DataFrame:
    """Return the row ``count`` of each duplicate or null ``doc_id``. The result is materialized."""
    return materialize(
        rows.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL"),
        "shared-ids",
    )


def split_by_id(
    rows: DataFrame, id_column: str, id_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (unmatched, matched) by whether their id is in ``id_counts``, a ``shared_ids`` result.

    The most frequent ids are matched with a broadcast join, so their rows are never shuffled by id.
    """

    def split(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        join_condition = df[id_column].cast("long").eqNullSafe(ids["doc_id"])
        return df.join(ids, join_condition, "left_anti"), df.join(
            ids, join_condition, "left_semi"
        )

    if id_counts.count() <= MAX_HOT_KEYS:
        return split(rows, broadcast(id_counts))
    remaining, frequent = split(
        rows, broadcast(materialize(_get_top_keys(id_counts, ["doc_id"]), "hot-keys"))
    )
    unmatched, infrequent = split(remaining, id_counts)
    return unmatched, frequent.union(infrequent)


def with_hot_key_salt(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` salt column that is unique for each row of a hot ``doc_id`` and null for all other rows.

    Hashing cannot spread identical rows across partitions, but this salt can. It is materialized so that retried tasks
    see the same values.
    """
    hot_ids = shared_ids(rows).filter(col("count") > ROWS_PER_SALT)
    if hot_ids.isEmpty():
        return rows.withColumn("copy", lit(None).cast("long"))
    other_rows, hot_rows = split_by_id(rows, "doc_id", hot_ids)
    salted = materialize(
        hot_rows.withColumn("copy", monotonically_increasing_id()), "numbered-copies"
    )
    return other_rows.unionByName(salted, allowMissingColumns=True)


def _get_top_keys(sizes: DataFrame, key: Sequence[str]) -> DataFrame:
    return sizes.orderBy(desc("count"), *key).limit(MAX_HOT_KEYS)
