"""Test the quality rules and classifier. Low-quality examples are synthetically corrupted prose."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    create_labels_df,
    build_edge_case_rows,
    generate_text,
    words_of,
)
from tests.market import collect_sorted_rows
from tickerloom.llm import random_indexing
from tickerloom.llm.boosting import fit_forest
from tickerloom.llm.fitting import sigmoid
from tickerloom.llm.network import fit_network, fit_temperature
from tickerloom.llm.quality_classifier import learn_quality_classifier
from tickerloom.llm.quality_rules import (
    COUNT_NAMES,
    learn_quality_rules,
    compute_text_statistics,
)
from tickerloom.llm.words import split_words

CORRUPTIONS = [
    lambda word: f"{word}###",
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} |",
]


def example(doc_id: int) -> str:
    """Return clean text for an even ID and corrupted text for an odd ID."""
    words = generate_text(30 + doc_id % 50, doc_id).split()
    return " ".join(map(CORRUPTIONS[doc_id % 3], words) if doc_id % 2 else words)


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark,
        [
            *build_edge_case_rows(),
            *((doc_id, example(doc_id)) for doc_id in range(100, 300)),
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(0, 0), (4, None), (None, 1)]
    return create_labels_df(
        spark,
        "quality",
        [*edge_case_labels, *((n, 1 - n % 2) for n in [100, *range(100, 200)])],
    )


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = list(zip(*(words[start:] for start in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(start, start + 5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a b c ", "é\n", "\n", "#", "\r", "\x1c", "日"])
        ).map("".join),
        min_size=1,
    )
)
def test_text_statistics_match_reference(texts):
    statistics = compute_text_statistics(pa.array(texts))
    assert list(zip(*(statistics[name] for name in COUNT_NAMES))) == list(
        map(plain_counts, texts)
    )


def test_rules_keep_unseen_clean_texts_and_reject_base_rule_failures(documents, labels):
    rules = learn_quality_rules(documents, labels)
    for doc_id, text, verdict in documents.select(
        "doc_id", "text", rules.judge("text")
    ).collect():
        counts = plain_counts(text)
        assert verdict[:6] == (
            *counts,
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0],
        )
        assert verdict.kept == (not verdict.base_failed and verdict.score >= 0.5)
        assert (doc_id or 0) < 200 or verdict.kept == (doc_id % 2 == 0)


def test_forest_respects_monotonic_constraints():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1]) > 0
    )

    def compute_score_deltas(forest, feature_index: int) -> np.ndarray:
        sweeps = np.repeat(features[:100, None], 50, axis=1)
        sweeps[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.probabilities(sweeps.reshape(-1, 3)).reshape(100, 50))

    constrained, unconstrained = (
        fit_forest(features[500:], labels[500:], np.array(signs))
        for signs in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_score_deltas(constrained, 0).min()
        >= 0
        >= compute_score_deltas(constrained, 1).max()
        and compute_score_deltas(constrained, 0).max() > 0
    )
    assert (
        compute_score_deltas(unconstrained, 0).min() < 0
        and compute_score_deltas(constrained, 2).min() < 0
    )
    assert (
        (unconstrained.probabilities(features[:500]) > 0.5) == labels[:500]
    ).mean() > 0.9


def test_classifier_separates_unseen_clean_and_corrupted_texts(documents, labels):
    classifier = learn_quality_classifier(documents, labels)
    for doc_id, text, score in documents.select(
        "doc_id", "text", classifier.score("text")
    ).collect():
        assert 0 <= score <= 1 and (words_of(text) or score == 0)
        assert (doc_id or 0) < 200 or (score >= 0.5) == (doc_id % 2 == 0)


def test_models_return_neutral_predictions_without_labels(spark, labels):
    documents_df = create_documents_df(spark, [(1, example(1))])
    rules, classifier = (
        train_fn(documents_df, labels.limit(0))
        for train_fn in (learn_quality_rules, learn_quality_classifier)
    )
    assert collect_sorted_rows(
        documents_df.select(rules.judge("text")["kept"], classifier.score("text"))
    ) == [(True, 0.5)]


def test_word_vector_is_normalized_sum_of_context_index_vectors(spark):
    texts = ["red cat sat down here", "red dog sat down", "blue fish swam"]
    embeddings = random_indexing.learn_word_vectors(
        create_documents_df(spark, enumerate(texts))
    ).table
    cat, dog, fish = embeddings[
        random_indexing.embedding_indices(split_words(pa.array(["cat dog fish"])))[0]
    ]
    expected = np.zeros(random_indexing.DIMENSIONS)
    for sign, dimensions in random_indexing.index_vectors(
        split_words(pa.array(["red sat down"]))
    ):
        np.add.at(expected, dimensions, sign)
    assert (
        np.allclose(cat, expected / np.linalg.norm(expected))
        and np.allclose(cat, dog)
        and cat @ fish < 0.5
    )


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(2)
    features = rng.choice([-1, 1], (5000, 2)) + rng.normal(0, 0.1, (5000, 2))
    true_labels = features.prod(axis=1) > 0
    scores = fit_network(
        features, true_labels ^ (rng.random(5000) < 0.2)
    ).probabilities(features)
    assert (scores[true_labels].mean(), scores[~true_labels].mean()) == pytest.approx(
        (0.8, 0.2), abs=0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.05)


def test_forest_predictions_match_recursive_tree_traversal():
    rows = np.random.default_rng(1).integers(10, size=(300, 3)).astype(float)
    forest = fit_forest(
        rows,
        (rows[:, 0] > rows[:, 1] + rows[:, 2] % 2).astype(int),
        np.array([1, -1, 0]),
    )

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        left, right = forest.children[node]
        if left == node:
            return forest.values[node]
        return get_leaf_value(
            right if row[forest.features[node]] > forest.thresholds[node] else left, row
        )

    logits = np.array(
        [
            forest.prior + sum(get_leaf_value(root, row) for root in forest.roots)
            for row in rows
        ]
    )
    assert (
        forest.probabilities(rows) == pytest.approx(sigmoid(logits))
        and np.ptp(logits) > 2
    )
