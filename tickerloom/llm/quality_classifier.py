"""A text quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tickerloom.llm.network import Network, TrainingConfig, fit_network
from tickerloom.llm.random_indexing import (
    POOLED_DIMENSIONS,
    WordVectors,
    learn_word_vectors,
)
from tickerloom.llm.tasks import (
    collect_examples,
    sample_labelled_documents,
    to_list_array,
    apply_text_udf,
)
from tickerloom.llm.words import WHITE_SPACE


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. Its size is about 6 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is high quality. Null or blank texts score zero.

        Long texts are pooled without truncation, and identical texts get identical scores. No other column is read.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: broadcast_model.value.probabilities(texts), "double", text
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        has_word = pc.match_substring_regex(texts, f"[^{WHITE_SPACE}]").fill_null(False)
        return pc.if_else(
            has_word, self.network.probabilities(self.vectors.pool(texts)), 0.0
        )


def learn_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_size: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityClassifier:
    """Learn word vectors from all ``documents`` and fit a network on at most ``sample_size`` labelled documents.

    Label 1 means high quality. The network's training set comes from ``sample_labelled_documents``: rows are
    deduplicated, and those with a null id or label are dropped. With no labelled documents (e.g. an empty table), every
    non-blank text scores 0.5. Other columns are ignored regardless of their names.
    """
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        learn_word_vectors(documents, text_column)
    )
    sample_df = sample_labelled_documents(
        documents, labels, label_column, sample_size, id_column, text_column
    )
    pooled_col = apply_text_udf(
        lambda texts: to_list_array(broadcast_vectors.value.pool(texts)),
        "array<float>",
        "text",
    )
    features, targets = collect_examples(sample_df, pooled_col, POOLED_DIMENSIONS)
    has_word = features.any(axis=1)
    return QualityClassifier(
        broadcast_vectors.value,
        fit_network(features[has_word], targets[has_word], training),
    )
