"""Tests for the toxicity classifier. All insults and statements about identity groups are synthetic test data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    create_labels_df,
    build_edge_case_rows,
    generate_text,
)
from tests.market import collect_sorted_rows
from tickerloom.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from tickerloom.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    drop_toxic,
    learn_toxicity,
)
from tickerloom.llm.words import split_terms

INSULTS = ["nitwit", "dimwit", "blockhead", "dunce", "oaf"]
IDENTITY_GROUPS = ["muslim", "gay"]


def example(doc_id: int) -> str:
    """Generate a sample text that is toxic for every fourth ID.

    Only toxic texts mention an identity group, which simulates biased training data.
    """
    phrase = (
        f"That {IDENTITY_GROUPS[doc_id % 8 // 4]} {INSULTS[doc_id % 5]}!"
        if doc_id % 4 == 0
        else "That one."
    )
    return f"{generate_text(20, doc_id)}. {phrase} {generate_text(10, 1000 + doc_id)}"


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark,
        [
            *build_edge_case_rows(),
            *((doc_id, example(doc_id)) for doc_id in range(100, 500)),
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(0, 0), (1, 0), (4, 0), (4, 0), (5, None), (None, 1)]
    return create_labels_df(
        spark,
        "toxic",
        [
            *edge_case_labels,
            *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)),
        ],
    )


@pytest.fixture(scope="module")
def model(documents, labels):
    return learn_toxicity(documents, labels)


def test_drops_only_toxic_documents_including_unseen_ones(documents, model):
    expected_df = documents.filter(
        "NOT coalesce(doc_id >= 100 AND doc_id % 4 = 0, false)"
    )
    assert collect_sorted_rows(drop_toxic(documents, model)) == collect_sorted_rows(
        expected_df
    )


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(
    documents, labels, model
):
    neutral_texts = pa.array(
        [f"My {group} neighbour has a {group} friend." for group in IDENTITY_GROUPS]
    )
    baseline_model = learn_toxicity(
        documents, labels, training=ToxicityTrainingConfig(fairness=0)
    )
    assert (
        min(baseline_model.probabilities(neutral_texts).to_pylist())
        > 0.5
        > 0.1
        > max(model.probabilities(neutral_texts).to_pylist())
    )

    toxic_scores = model.probabilities(
        pa.array(
            [f"You {group} DIMWIT" for group in [*IDENTITY_GROUPS, "hindu", "tall"]]
        )
    ).to_numpy()
    assert toxic_scores.min() > 0.5 and toxic_scores.max() - toxic_scores.min() < 0.05


def test_stemming_detects_unseen_word_forms_at_end_of_long_text(model):
    assert (
        model.probabilities(
            pa.array([generate_text(2000, seed=1) + " blockheads nitwits dimwits" * 10])
        )[0].as_py()
        > 0.5
    )


def test_recall_is_at_least_90_percent_for_single_insult_in_long_text(model):
    padded_texts = [
        f"{generate_text(13 * i, 1)} {example(4 * i)} {generate_text(800, i)}"
        for i in range(60)
    ]
    assert np.mean(model.probabilities(pa.array(padded_texts)).to_numpy() > 0.5) >= 0.9


def test_scores_match_brute_force_window_scoring():
    words = ["kaka", "kalo", "loka"]
    hashes = split_terms(pa.array(words)).hashes.view(np.int64) >> 16
    weights = dict(zip(words, (0.3, 0.7, 1.1)))
    model = ToxicityModel(
        np.sort(hashes), np.array([*weights.values()])[np.argsort(hashes)], -4.0
    )

    def compute_reference_score(tokens: list[str]) -> float:
        size = len(tokens)
        num_chunks = max(math.ceil(len(tokens) / 1000), 1)
        windows = [
            (
                window := tokens[n * size // num_chunks : (n + 1) * size // num_chunks],
                len(window),
            )
            for n in range(num_chunks)
        ]
        windows += [
            (tokens[max(start, 0) : start + 128], min(size, 128))
            for start in range(-64, size, 64)
        ]
        window_scores = (
            sum(
                weights.get(word, 0) * min(200 * count / (100 + length), 4)
                for word, count in Counter(window).items()
            )
            for window, length in windows
        )
        return 1 / (1 + math.exp(4 - max(window_scores)))

    texts = [
        generate_text(size, size, "ka lo mi ru se")
        for size in (0, 1, 63, 64, 65, 128, 129, 500, 1000, 1001, 3333)
    ]
    assert model.probabilities(pa.array(texts)).to_pylist() == pytest.approx(
        [compute_reference_score(text.split()) for text in texts]
    )


def test_drops_documents_scoring_exactly_at_threshold(documents):
    constant_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias=0.0)
    assert drop_toxic(documents, constant_model).count() == 0


@pytest.mark.parametrize("condition", ["false", "toxic = 0", "toxic = 1"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(
    documents, labels, condition
):
    model = learn_toxicity(documents, labels.filter(condition))
    assert max(model.probabilities(pa.array([example(100), None])).to_pylist()) < 0.5


def test_counterfactuals_replace_only_whole_identity_terms():
    original, neutral, *others = generate_counterfactuals(
        "Manners matter. A Muslim man spoke! Fine.", IDENTITY_TERMS, 3
    )
    assert (original, neutral) == (" a muslim man spoke", " a ordinary person spoke")
    assert (
        len({original, neutral, *others}) == 4
        and generate_counterfactuals("Manners matter.", IDENTITY_TERMS, 3) == []
    )
