"""Train and apply the models. Each job saves its model artifacts under a new ``model_path``."""

import json
import logging
from dataclasses import asdict

from pyspark.sql.functions import col, isnotnull

from tickerloom.filesystem import Folder
from tickerloom.models import anomalies, losses, peers
from tickerloom.operators.cleaning import RATIO_NAMES
from tickerloom.plans import datasets
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import materialize, save

log = logging.getLogger(__name__)


def forecast_losses(
    context: Context, model_path: str, year: int | None = None
) -> JobResult:
    """Predict each company's probability of a loss in ``year``, training only on earlier statements.

    ``year`` defaults to the last completed year. Its labels are known but held out, so ROC AUC can be reported.
    """
    year = year or context.settings.finished_years[-1]
    examples = materialize(
        losses.build_labelled_examples(datasets.get_income_panel(context)),
        "loss-examples",
    )
    losses.train(
        examples.filter((col("year") < year - 1) & isnotnull("label")), model_path
    )
    scored = losses.score(examples.filter(col("year") == year - 1), model_path)
    roc_auc = losses.compute_roc_auc(scored)
    log.info("loss forecast for %d: area under the ROC curve is %s", year, roc_auc)
    return JobResult(scored, {"held_out_area_under_curve": roc_auc})


def cluster_peers(context: Context, model_path: str, clusters: int = 8) -> JobResult:
    """Return each company's peer cluster and distance to its centroid. The centroids are saved as Parquet."""
    features = materialize(
        peers.build_rank_features(datasets.clean_ratios(context)), "peer-features"
    )
    assignments = peers.assign_clusters(features, clusters)
    centroids = save(peers.compute_centroids(assignments), model_path)
    return JobResult(peers.with_centroid_distance(assignments, centroids))


def find_ratio_anomalies(context: Context, model_path: str) -> JobResult:
    """Score every stored company-year for likely data errors. The scalers and industry profiles are saved."""
    industries = datasets.get_cleaned_companies(context).select(
        "ticker", "industry_name"
    )
    ratios_with_ticker = datasets.clean_ratios(context).filter("ticker IS NOT NULL")
    ratios = materialize(
        ratios_with_ticker.join(industries, "ticker", "left"), "ratios-by-industry"
    )
    scalers = anomalies.fit_market_scalers(ratios, RATIO_NAMES)
    standardised = anomalies.standardise(ratios, scalers)
    model_dir = Folder(context.spark, model_path)
    profiles = save(
        anomalies.fit_peer_profiles(standardised), model_dir.path("profiles")
    )
    model_dir.write_new_text(
        "scales.json",
        json.dumps(
            {name: asdict(scaler) for name, scaler in scalers.items()}, indent=1
        ),
    )
    return JobResult(anomalies.score(standardised, profiles, scalers))
