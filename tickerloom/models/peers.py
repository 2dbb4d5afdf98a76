"""Cluster companies into peer groups by profitability, leverage, efficiency and valuation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from tickerloom.operators.merge import keep_last
from tickerloom.operators.ordering import with_ranks
from tickerloom.operators.sheets import ANNUAL_KEY

FEATURE_RATIOS = ("roaa", "debt_to_assets_ratio", "total_asset_turnover", "pb")

_SEEDS = range(1, 11)
# Features are in the range 0 to 1, so centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 0.005


def build_rank_features(ratios_df: DataFrame) -> DataFrame:
    """Build percentile-rank features from each ticker's latest year that has all ``FEATURE_RATIOS``.

    A rank is the fraction of tickers with a lower value. Ranks put the ratios on one scale and are robust to outliers.
    """
    latest_df = keep_last(
        ratios_df.select(*ANNUAL_KEY, *FEATURE_RATIOS).dropna(), ["ticker"], ["year"]
    )
    unpivoted_df = latest_df.unpivot(
        list(ANNUAL_KEY), list(FEATURE_RATIOS), "ratio", "value"
    )
    ranks_sql = ", ".join(
        f"max(below / total) FILTER (WHERE ratio = {name!r})" for name in FEATURE_RATIOS
    )
    return (
        with_ranks(unpivoted_df, ["ratio"], spread_by=["ticker"])
        .groupBy(*ANNUAL_KEY)
        .agg(expr(f"array({ranks_sql}) AS features"))
    )


def assign_clusters(features: DataFrame, max_clusters: int) -> DataFrame:
    """Add each row's k-means ``cluster``, retrying with the next seed if a fit leaves a cluster empty."""
    num_clusters = features.select("features").distinct().limit(max_clusters).count()
    if num_clusters < 2:
        return features.withColumn("cluster", lit(0))
    vectors_df = features.withColumn("point", array_to_vector("features"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            featuresCol="point",
            predictionCol="cluster",
        ).fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(vectors_df).drop("point")


def compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return the centroid and size of each cluster."""
    means_sql = ", ".join(
        f"avg(features[{index}])" for index in range(len(FEATURE_RATIOS))
    )
    return clustered_df.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre"), count("*").alias("companies")
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Add each row's Euclidean ``distance`` to its cluster centroid. ``centroids_df`` has one row per cluster."""
    squared_distance_sql = " + ".join(
        f"pow(features[{index}] - centre[{index}], 2)"
        for index in range(len(FEATURE_RATIOS))
    )
    return clustered_df.join(broadcast(centroids_df), "cluster").selectExpr(
        *clustered_df.columns, f"sqrt({squared_distance_sql}) AS distance"
    )
