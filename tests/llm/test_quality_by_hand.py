"""Test the quality classifier against a reference implementation that loops over words and neurons."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    create_labels_df,
    generate_text,
    words_of,
)
from tickerloom.llm.network import Network
from tickerloom.llm.quality_classifier import learn_quality_classifier
from tickerloom.llm.random_indexing import (
    DIMENSIONS,
    CONTEXT_WINDOW,
    index_vectors,
    embedding_indices,
)
from tickerloom.llm.words import split_words


def reference_word_vectors(tokenized_texts: list[list[str]]) -> dict[str, np.ndarray]:
    split_by_word = {
        word: split_words(pa.array([word]))
        for words in tokenized_texts
        for word in words
    }
    indices_by_word = {
        word: embedding_indices(split).ravel().tolist()
        for word, split in split_by_word.items()
    }
    context_sums = defaultdict(lambda: np.zeros(DIMENSIONS))
    for words in tokenized_texts:
        for i, word in enumerate(words):
            for context_word in (
                words[max(i - CONTEXT_WINDOW, 0) : i]
                + words[i + 1 : i + 1 + CONTEXT_WINDOW]
            ):
                for sign, (dimension,) in index_vectors(split_by_word[context_word]):
                    for index in indices_by_word[word]:
                        context_sums[index][dimension] += sign
    return {
        word: sum(
            context_sums[index] / max(np.linalg.norm(context_sums[index]), 1)
            for index in indices
        )
        for word, indices in indices_by_word.items()
    }


def reference_score(vectors: list[np.ndarray], network: Network) -> float:
    if not vectors:
        return 0.0
    deltas = [
        abs(vector - previous) for previous, vector in zip([0, *vectors], vectors)
    ]
    inputs = (
        np.append(sum(vectors), sum(deltas)) / len(vectors) - network.centre
    ) / network.scale
    neurons = zip(network.hidden_weights.T, network.hidden_bias, network.output_weights)
    logit = (
        sum(
            max(inputs @ weights + bias, 0) * output_weight
            for weights, bias, output_weight in neurons
        )
        + network.output_bias.item()
    )
    return (1 + math.tanh(logit / network.temperature / 2)) / 2


def test_scores_match_reference_implementation(spark):
    texts = [
        *(
            generate_text(30, n) if n % 2 else f"{generate_text(3, n)} " * 10
            for n in range(60)
        ),
        None,
        "",
        "alone",
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    # Flip every seventh label so that the scores do not all saturate at 0 or 1.
    labels_df = create_labels_df(
        spark, "quality", [(n, (n + (n % 7 == 0)) % 2) for n in range(60)]
    )
    classifier = learn_quality_classifier(documents_df, labels_df)
    vectors = reference_word_vectors([*map(words_of, texts)])
    expected = [
        reference_score([vectors[word] for word in words_of(text)], classifier.network)
        for text in texts
    ]
    scores = [
        score
        for _, score in sorted(
            documents_df.select("doc_id", classifier.score("text")).collect()
        )
    ]
    assert (
        scores == pytest.approx(expected, abs=1e-4)
        and len({round(score, 3) for score in scores}) > 5
    )
