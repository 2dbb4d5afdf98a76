"""Keyed writes as set operations: deduplication, upsert, insert-if-absent and replacement by company."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from tickerloom.functions import quoted
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.frames import salted_join

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``ingest_seq``. Rows that share it are exact duplicates, so any of them can be kept."""
    return feed.dropDuplicates(["ingest_seq"])


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value per key.

    Uses an aggregation rather than a window, so each task shuffles one row per key however often the key repeats.
    """
    return _keep_one_per_key(df, keys, order_by, max_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return the full row with the smallest ``order_by`` value per key."""
    return _keep_one_per_key(df, keys, order_by, min_by)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, sort_key).alias("kept"))
        .select(*keys, "kept.*")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    version: str | None = None,
    only_if: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target``; both must be unique by key. ``action`` records the outcome for each row.

    New keys are inserted, with nulls in columns missing from the source. Matched keys have their ``update`` columns
    (by default all source columns) overwritten, even with nulls. With a ``version`` column, the update is skipped when
    the target's version is greater, so late and replayed batches are safe. Columns in ``only_if`` are instead updated
    according to their own SQL conditions on the ``old`` and ``new`` rows.
    """
    target_columns = [name for name in target.columns if name not in keys]
    source_columns = [name for name in source.columns if name not in keys]
    update = source_columns if update is None else update

    update_condition = "new IS NOT NULL"
    if version:
        update_condition += f" AND (old.{quoted(version)} IS NULL OR new.{quoted(version)} >= old.{quoted(version)})"
    action_sql = f"CASE WHEN old IS NULL THEN '{INSERTED}' WHEN {update_condition} THEN '{UPDATED}' ELSE '{KEPT}' END AS action"

    def build_merge_expr(name: str) -> str:
        old_value = f"old.{quoted(name)}" if name in target_columns else "NULL"
        new_value = f"new.{quoted(name)}" if name in source_columns else "NULL"
        overwrite_condition = (
            f"action <> '{KEPT}'" if name in update else f"action = '{INSERTED}'"
        )
        if only_if and name in only_if:
            overwrite_condition = f"old IS NULL OR {only_if[name]}"
        return f"IF({overwrite_condition}, {new_value}, {old_value}) AS {quoted(name)}"

    return (
        target.select(*keys, struct(*target_columns).alias("old"))
        .join(
            source.select(*keys, struct(*source_columns).alias("new")),
            list(keys),
            "full",
        )
        .selectExpr("*", action_sql)
        .selectExpr(
            *map(quoted, keys),
            *map(build_merge_expr, dict.fromkeys(target_columns + source_columns)),
            "action",
        )
    )


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``, i.e. those an insert-if-absent would add."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def replace_companies(
    target: DataFrame,
    source: DataFrame,
    tickers: DataFrame,
    normalize_target: bool = True,
) -> DataFrame:
    """Drop the ``target`` rows that match the normalized ``tickers``, then append ``source``.

    If ``normalize_target`` is false, a target ticker that differs in case or whitespace counts as a different company.
    """
    replaced_tickers = tickers.selectExpr("ticker AS company").distinct()
    keyed_target = target.withColumn(
        "company", normalize_ticker("ticker") if normalize_target else col("ticker")
    )
    retained_rows = salted_join(
        keyed_target, replaced_tickers, "company", "left_anti", spread_by=["row_seq"]
    ).select(target.columns)
    return retained_rows.unionByName(source, allowMissingColumns=True)
