"""Test that every model gives the same results after a save/load round trip, in batch and streaming."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.market import collect_sorted_rows
from tickerloom.llm.language import fit_language_profiles
from tickerloom.llm.pii import learn_detector
from tickerloom.llm.quality_classifier import learn_quality_classifier
from tickerloom.llm.quality_rules import learn_quality_rules
from tickerloom.llm.queries import read_table
from tickerloom.llm.saved_models import load_model, save_model
from tickerloom.llm.toxicity import ToxicityModel, learn_toxicity

UNTRAINED_MODEL = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1.0)


def apply_models(
    documents_df: DataFrame,
    language_profiles,
    detector,
    classifier,
    rules,
    toxicity_model,
) -> DataFrame:
    predict_fns = [
        language_profiles.identify,
        detector.masked,
        classifier.score,
        rules.judge,
        toxicity_model.score,
    ]
    return documents_df.select(
        "doc_id",
        *(
            predict_fn("text").alias(f"result_{i}")
            for i, predict_fn in enumerate(predict_fns)
        ),
    )


def test_loaded_models_in_streaming_match_trained_models_in_batch(
    spark, data_root, tmp_path
):
    documents_df, labels_df = (
        read_table(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    trained_models = [
        fit_language_profiles(documents_df),
        learn_detector(documents_df, surrogates=512),
    ]
    trained_models += [
        train_fn(documents_df, labels_df)
        for train_fn in (learn_quality_classifier, learn_quality_rules, learn_toxicity)
    ]
    model_dir, input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("models", "in", "out", "progress")
    )
    for model in trained_models:
        save_model(spark, model, model_dir)
    loaded_models = [
        load_model(spark, type(model), model_dir) for model in trained_models
    ]

    documents_df.write.parquet(input_dir)
    stream_writer = apply_models(
        spark.readStream.schema(documents_df.schema).parquet(input_dir), *loaded_models
    ).writeStream
    stream_writer.trigger(availableNow=True).start(
        output_dir, "parquet", checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert (
        collect_sorted_rows(spark.read.parquet(output_dir))
        == collect_sorted_rows(apply_models(documents_df, *trained_models))
        != []
    )


def test_loading_missing_model_and_overwriting_saved_model_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has no ToxicityModel"):
        load_model(spark, ToxicityModel, str(tmp_path))
    save_model(spark, UNTRAINED_MODEL, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, UNTRAINED_MODEL, str(tmp_path))


def test_load_rejects_pickled_content(spark, tmp_path):
    np.savez(
        tmp_path / "ToxicityModel.npz",
        **{"ToxicityModel.features": np.array([print], object)},
    )
    with pytest.raises(ValueError, match="allow_pickle"):
        load_model(spark, ToxicityModel, str(tmp_path))
