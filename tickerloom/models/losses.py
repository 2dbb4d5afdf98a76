"""Predict which companies will report a loss next year, using logistic regression on past income statements."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, tanh

from tickerloom.functions.numbers import divide

FEATURES = (
    "margin",
    "operating_margin",
    "gross_margin",
    "interest_burden",
    "is_loss",
    "mean_margin",
    "loss_share",
)

# Revenue shares are bounded by tanh(share * scale), so that a company with near-zero revenue cannot dominate the fit.
_SQUASH_SCALE = 4.0
_RIDGE_PENALTY = 1e-3
# Aggregation order is non-deterministic and changes the last digits of the coefficients. Rounding hides that noise.
_PROBABILITY_PLACES = 6


def build_yearly_features(income_df: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each ticker and year with a non-null profit, using only that year and earlier ones."""

    def scale_by_revenue(item: str) -> Column:
        return coalesce(
            tanh(divide(item, F.abs("net_revenue")) * _SQUASH_SCALE), lit(0.0)
        )

    cumulative_window = Window.partitionBy("ticker").orderBy("year")
    return (
        income_df.filter("parent_profit IS NOT NULL")
        .select(
            "ticker",
            "year",
            scale_by_revenue("parent_profit").alias("margin"),
            scale_by_revenue("operating_profit").alias("operating_margin"),
            scale_by_revenue("gross_profit").alias("gross_margin"),
            scale_by_revenue("interest_expense").alias("interest_burden"),
            (col("parent_profit") < 0).cast("double").alias("is_loss"),
        )
        .withColumns(
            {
                "mean_margin": avg("margin").over(cumulative_window),
                "loss_share": avg("is_loss").over(cumulative_window),
            }
        )
    )


def build_labelled_examples(income_df: DataFrame) -> DataFrame:
    """Return ``build_yearly_features`` with a ``label``: 1 for a loss the next year, 0 for no loss, null if unknown."""
    next_year_window = Window.partitionBy("ticker").orderBy("year").rangeBetween(1, 1)
    return build_yearly_features(income_df).withColumn(
        "label", F.max("is_loss").over(next_year_window)
    )


def train(labelled_df: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist.

    One all-zero example per class is added as a prior, so that training succeeds even for a market with no losses or
    no history.
    """
    prior_df = labelled_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *[f"0D AS {name}" for name in FEATURES], "double(id) AS label"
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY),
    ]
    Pipeline(stages=stages).fit(
        labelled_df.select(*FEATURES, "label").unionByName(prior_df)
    ).save(model_path)


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to ``build_labelled_examples`` rows and return ``ticker, loss_probability, actual_loss``."""
    return (
        PipelineModel.load(model_path)
        .transform(examples_df)
        .select(
            "ticker",
            F.round("prediction", _PROBABILITY_PLACES).alias("loss_probability"),
            col("label").cast("boolean").alias("actual_loss"),
        )
    )


def compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Return the area under the ROC curve for the labelled rows, or None unless both classes are present."""
    labelled_df = scored_df.filter("actual_loss IS NOT NULL").selectExpr(
        "loss_probability", "double(actual_loss) AS label"
    )
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="loss_probability").evaluate(
        labelled_df
    )
