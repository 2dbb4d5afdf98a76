"""Tests for models and approximations: accuracy on holdout or synthetic data, error bounds, and degenerate input."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lower

from tests.comparison import run_duckdb_sql
from tests.market import collect_sorted_rows
from tickerloom.models.peers import FEATURE_RATIOS
from tickerloom.operators.cleaning import RATIO_NAMES
from tickerloom.operators.prices import active_tickers
from tickerloom.plans import learning
from tickerloom.queries import industries, prices, sql
from tickerloom.queries.data import open_seeded_context
from tickerloom.sources.feeds import INCOME_WIDE
from tickerloom.warehouse import tables


def test_loss_forecast_meets_auc_threshold_on_holdout_year(spark, data_root, tmp_path):
    result = learning.forecast_losses(
        open_seeded_context(spark, str(data_root / "sf0.1")), str(tmp_path / "model")
    )
    predictions = result.rows.collect()
    positive_scores, negative_scores = (
        np.array([r.loss_probability for r in predictions if r.actual_loss is label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    assert auc >= 0.85
    assert result.counts["held_out_area_under_curve"] == pytest.approx(auc, abs=0.01)
    assert all(0 <= row.loss_probability <= 1 for row in predictions)


def test_holdout_year_does_not_leak_into_forecast(spark, market):
    rng = np.random.default_rng(3)

    def make_statements(years):
        return [
            {
                "ticker": f"T{n}",
                "year": year,
                "net_sales": [10.0, 0.0, None][n % 3],
                "parent_share": rng.normal(),
            }
            for n in range(30)
            for year in years
        ]

    market.land(INCOME_WIDE, *make_statements(range(2020, 2024)))
    without_holdout_df = industries.loss_forecast(spark, market.context)
    market.land(INCOME_WIDE, *make_statements([2024]))
    with_holdout_df = industries.loss_forecast(spark, market.context)
    assert collect_sorted_rows(
        without_holdout_df, "ticker", "loss_probability"
    ) == collect_sorted_rows(with_holdout_df, "ticker", "loss_probability")
    assert (
        without_holdout_df.where("actual_loss IS NULL").count(),
        with_holdout_df.where("actual_loss IS NULL").count(),
    ) == (30, 0)


def test_loss_probability_defaults_to_half_without_training_data(spark, market):
    market.land(INCOME_WIDE, {"ticker": "AAA", "year": 2023, "parent_share": -math.inf})
    assert collect_sorted_rows(industries.loss_forecast(spark, market.context)) == [
        ("AAA", 0.5, None)
    ]


def test_peer_clusters_have_low_inertia_and_exact_features(spark, data_root):
    data_dir = data_root / "sf0.1"
    ratios_pdf = (
        run_duckdb_sql(data_dir, sql.build_sql("clean_ratios"))
        .to_pandas()
        .dropna(subset=["ticker", *FEATURE_RATIOS])
    )
    latest_pdf = ratios_pdf.sort_values("year").groupby("ticker").last()
    percentile_ranks = (
        (latest_pdf[list(FEATURE_RATIOS)].rank(method="min") - 1) / len(latest_pdf)
    ).to_numpy()

    clusters_pdf = (
        industries.peer_clusters(spark, str(data_dir)).orderBy("ticker").toPandas()
    )
    assert (list(clusters_pdf.ticker), list(clusters_pdf.year)) == (
        list(latest_pdf.index),
        list(latest_pdf.year),
    )
    assert np.array_equal(np.stack(clusters_pdf.features), percentile_ranks)
    centroids = np.stack(
        [
            percentile_ranks[clusters_pdf.cluster == cluster].mean(axis=0)
            for cluster in range(8)
        ]
    )
    assert np.allclose(
        clusters_pdf.distance,
        np.linalg.norm(percentile_ranks - centroids[clusters_pdf.cluster], axis=1),
    )
    assert (clusters_pdf.distance**2).sum() <= 0.55 * (
        (percentile_ranks - percentile_ranks.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "values, clusters", [([], 0), ([1.0, 1.0], 1), ([1.0, 1.0, 2.0, 3.0], 3)]
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(
    spark, market, values, clusters
):
    rows = [
        {"ticker": f"T{n}", "year": 2020, **dict.fromkeys(FEATURE_RATIOS, value)}
        for n, value in enumerate(values)
    ]
    market.store(tables.RATIOS, *[{"row_seq": n, **row} for n, row in enumerate(rows)])
    assignments = industries.peer_clusters(spark, market.context).collect()
    assert len({row.cluster for row in assignments}) == clusters
    assert [row.distance for row in assignments] == [0] * len(values)


def test_injected_anomalies_are_flagged_with_suspect_ratio(spark, market):
    """Use synthetic ratios for two industries with different means, driven by one latent factor per company."""
    rng = np.random.default_rng(5)
    factors = rng.normal(size=(2000, 1))
    values = (
        np.where(np.arange(2000)[:, None] % 2, 60, 100)
        + 10 * factors
        + rng.normal(size=(2000, 30))
    )
    values[rng.random(values.shape) < 0.1] = np.nan
    # Inject a unit error and a value that is plausible alone but inconsistent with the company's other ratios.
    max_factor_idx = int(factors[::2].argmax()) * 2
    values[1, 3], values[max_factor_idx, 7] = 60_000, 60

    market.store(
        tables.COMPANIES,
        *[{"ticker": f"T{n}", "industry_name": "ab"[n % 2]} for n in range(2000)],
    )
    rows = [
        {"ticker": f"T{n}", **dict(zip(RATIO_NAMES, row))}
        for n, row in enumerate(values)
    ] + [{"ticker": "BLANK"}]
    market.store(
        tables.RATIOS,
        *[{"row_seq": n, "year": 2020, **row} for n, row in enumerate(rows)],
    )
    scored_df = industries.ratio_anomalies(spark, market.context)

    errors = {row.ticker: row for row in scored_df.where("likely_error").collect()}
    assert {ticker: row.suspect_ratio for ticker, row in errors.items()} == {
        "T1": "pb",
        f"T{max_factor_idx}": "gross_margin",
    }
    assert errors["T1"].expected_value == pytest.approx(60 + 10 * factors[1, 0], abs=3)
    assert collect_sorted_rows(
        scored_df.where("ticker = 'BLANK'"), "ratios_known", "score", "suspect_ratio"
    ) == [(0, 0, None)]


def test_unit_errors_are_flagged_with_few_false_positives_on_heavy_tailed_data(
    spark, market
):
    """Use synthetic ratios: Student's t with three degrees of freedom centered at 0 and 100, plus log-normal."""
    rng = np.random.default_rng(6)
    t_samples = rng.standard_t(3, size=(2000, 20)) + rng.standard_t(3, size=(2000, 1))
    values = np.hstack(
        [
            t_samples[:, :10],
            100 + t_samples[:, 10:],
            rng.lognormal(sigma=1.5, size=(2000, 10)),
        ]
    )
    values[:20, 12] *= 1000
    rows = [
        {"row_seq": n, "ticker": f"T{n}", **dict(zip(RATIO_NAMES, row))}
        for n, row in enumerate(values)
    ]
    market.store(tables.RATIOS, *[{"year": 2020, **row} for row in rows])
    flagged = {
        int(row.ticker[1:])
        for row in industries.ratio_anomalies(spark, market.context).collect()
        if row.likely_error
    }
    assert set(range(20)) <= flagged and len(flagged) - 20 <= 0.005 * 2000


def test_empty_ratio_table_has_no_anomalies(spark, market):
    assert industries.ratio_anomalies(spark, market.context).count() == 0


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = data_root / "sf0.1"
    groups = defaultdict(list)
    for cell in run_duckdb_sql(
        data_dir,
        f"{sql.build_sql('clean_ratio_cells')} WHERE value IS NOT NULL ORDER BY value",
    ).to_pylist():
        groups[cell["year"], cell["ratio"]].append(cell["value"])

    quantile_rows = industries.approx_ratio_quantiles(spark, str(data_dir)).collect()
    assert {(row.year, row.ratio): row.observations for row in quantile_rows} == {
        key: len(v) for key, v in groups.items()
    }
    for row in quantile_rows:
        values = groups[row.year, row.ratio]
        for fraction, quantile in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            ranks = range(
                bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
            )
            assert any(
                abs(rank - fraction * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_approx_active_tickers_is_exact_at_low_cardinality(spark, data_root):
    exact_count_sql = r"""
        SELECT period, count(*), count(DISTINCT ticker)
        FROM (
            SELECT unnest([strftime(time, '%Y-%m'), strftime(time, '%Y')]) AS period,
                upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ticker
            FROM price_feed WHERE volume > 0 AND time::DATE BETWEEN '2019-01-01' AND '2025-11-04'
        )
        WHERE ticker <> '' GROUP BY period ORDER BY period
    """
    expected = [
        tuple(row.values())
        for row in run_duckdb_sql(data_root / "sf0.01", exact_count_sql).to_pylist()
    ]
    assert (
        collect_sorted_rows(
            prices.approx_active_tickers(spark, str(data_root / "sf0.01"))
        )
        == expected
    )


def test_high_cardinality_estimate_is_invariant_to_duplicates_case_and_partitioning(
    spark,
):
    feed_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "concat('T', id) AS ticker", "TIMESTAMP_NTZ '2024-05-02' AS time", "1 AS volume"
    )
    noisy_df = feed_df.union(feed_df.withColumn("ticker", lower("ticker"))).repartition(
        7
    )
    date_range = (date(2024, 1, 1), date(2024, 12, 31))
    estimates = {
        row.active_tickers
        for df in (feed_df, noisy_df)
        for row in active_tickers(df, *date_range).collect()
    }
    assert len(estimates) == 1 and estimates.pop() == pytest.approx(100_000, rel=0.05)
