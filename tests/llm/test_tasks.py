"""Tests for aggregating per-task count arrays."""

import numpy as np
import pytest

from tickerloom.llm import tasks


@pytest.mark.parametrize("group_size", [1, 4, 1024])
def test_aggregated_counts_are_independent_of_group_size(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr(tasks, "_TABLES_PER_SUBTOTAL", group_size)
    cells_df = spark.range(0, 50_000, numPartitions=11).selectExpr(
        "id * id % 10007 AS cell"
    )
    total_counts = tasks.aggregate_batch_counts(
        cells_df,
        lambda task_counts, batch: np.add.at(task_counts, batch["cell"].to_numpy(), 1),
        20_000,
    )
    assert np.array_equal(
        total_counts, np.bincount(np.arange(50_000) ** 2 % 10007, minlength=20_000)
    )
