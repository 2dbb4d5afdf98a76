"""Tests for the salted join and ``split_by_id`` against plain joins and filters."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, count_if, expr, spark_partition_id

from tests.market import collect_sorted_rows
from tickerloom.llm import hot_keys
from tickerloom.llm.hot_keys import (
    shared_ids,
    split_by_id,
    salted_join,
    with_hot_key_salt,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame and a lookup table.

    A third of the rows have key 0, about a tenth have key 1, and some have a null key. AQE and automatic broadcast
    joins are disabled, so Spark does not broadcast tables or split or coalesce partitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN 1 WHEN id % 11 > 0 THEN id END AS key"
    return session.range(6000).selectExpr("id", key_expr), session.range(
        5000
    ).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how, most_keys", [("inner", 1), ("left", 10)])
def test_salted_join_matches_plain_join(skewed, monkeypatch, how, most_keys):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", most_keys)
    skewed_df, lookup_df = skewed
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def max_partition_share(df: DataFrame, condition: str) -> float:
    """Return the largest fraction of the rows matching ``condition`` that falls in a single partition."""
    counts = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(count_if(expr(condition)))
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how, hot", [("inner", "key = 0"), ("left", "key IS NULL")])
def test_salted_join_spreads_hot_key_across_partitions(skewed, monkeypatch, how, hot):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 50)
    assert max_partition_share(salted_join(*skewed, ["key"], ["id"], how), hot) < 1 / 3


@pytest.mark.parametrize("most_keys", [2, 1000])
def test_split_by_id_separates_ambiguous_ids_without_partition_skew(
    skewed, monkeypatch, most_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", most_keys)
    doc_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 300 THEN id div 3 WHEN id % 11 > 0 THEN id END AS doc_id"
    df = (
        skewed[0]
        .sparkSession.range(0, 6000, numPartitions=6)
        .selectExpr("id", doc_id_expr, "'extra' AS count")
    )
    unique_df, ambiguous_df = split_by_id(df, "doc_id", shared_ids(df))
    assert collect_sorted_rows(unique_df) == collect_sorted_rows(
        df.filter("doc_id >= 300")
    )
    assert collect_sorted_rows(ambiguous_df) == collect_sorted_rows(
        df.filter("doc_id < 300 OR doc_id IS NULL")
    )
    assert max_partition_share(ambiguous_df, "doc_id = 0") < 1 / 3


def test_only_rows_with_hot_ids_are_salted(skewed):
    salted_df = with_hot_key_salt(skewed[0].selectExpr("key AS doc_id"))
    assert salted_df.count() == 6000
    assert collect_sorted_rows(
        salted_df.dropna(subset="copy").groupBy("doc_id").agg(count_distinct("copy"))
    ) == [(0, 2000)]
