"""Tests for partition sizing when flattening statements. All responses are synthetic."""

from pyspark.sql.functions import spark_partition_id

from tests.market import make_annual_response, collect_sorted_rows, statement
from tickerloom.plans import datasets
from tickerloom.queries.statements import first_non_null
from tickerloom.sources import feeds


def test_flattening_scales_partition_count_with_total_body_size(market, monkeypatch):
    responses = [
        make_annual_response(f"T{number}", 1, statement(("inventory", {2020: number})))
        for number in range(200)
    ]
    market.land(feeds.STATEMENT_RESPONSES, *responses)
    monkeypatch.setattr(
        datasets, "BODY_BYTES_PER_TASK", 2 * len(responses[0]["data"]), raising=False
    )
    result_df = first_non_null(market.spark, market.context)
    assert collect_sorted_rows(result_df, "value") == [
        (number,) for number in range(200)
    ]
    partition_ids = [
        partition_id
        for (partition_id,) in result_df.select(spark_partition_id()).collect()
    ]
    assert max(map(partition_ids.count, partition_ids)) <= 10
