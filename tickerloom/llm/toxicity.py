"""A toxicity classifier with counterfactual regularisation.

Identity terms are frequent in abusive text, so a naive classifier learns to flag any text that mentions a group. Here
each labelled sentence with an identity term is paired with counterfactuals about other groups, and the loss penalises
any difference in their scores. See Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019.

The model is a logistic regression on word and stem frequencies. Weights are non-negative, so adding benign words cannot
cancel out an insult. A text gets the maximum score over its windows, so only nearby words can dilute one.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when, xxhash64

from tickerloom.llm.fitting import Adam, sigmoid
from tickerloom.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from tickerloom.llm.tasks import (
    sample_labelled_documents,
    map_batches,
    apply_text_udf,
    iter_text_slices,
)
from tickerloom.llm.words import (
    Words,
    hash_spans,
    concat_ranges,
    run_bounds,
    segment_sums,
    split_terms,
)
from tickerloom.runtime import staged

STEM_BYTES = (5, 7)
# Long windows detect abuse that is thinly spread. Short windows overlap by half and detect a toxic passage anywhere.
LONG_WINDOW_WORDS, SHORT_WINDOW_WORDS = 1000, 128
# A feature's value is its count per _RATE_WORDS words, with _PRIOR_WORDS added to the length to smooth short texts.
_RATE_WORDS, _PRIOR_WORDS, _MAX_RATE = 200, 100, 4
_TEXT_INDEX_BITS = 16
_BITMAP_MASK = (1 << 18) - 1


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. At most ``sample_size`` labelled documents are used.

    A feature is selected if it is more frequent in toxic texts, with a G-statistic of at least ``min_evidence``.
    ``shrinkage`` is the L2 regularisation strength. ``fairness`` weights the penalty on the squared logit difference
    between a sentence and each of its ``swaps`` counterfactuals.
    """

    sample_size: int = 20_000
    min_evidence: float = 8.0
    shrinkage: float = 0.01
    fairness: float = 1.0
    swaps: int = 3
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
    steps: int = 400


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)

    def transposed_times(self, errors: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], num_columns)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted feature hashes, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null and empty texts score like any with no matching feature.

        Very long texts are scored in full, and identical texts get identical scores. No other column is read.
        """
        return apply_text_udf(self.probabilities, "double", text)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum toxicity probability over its long and short windows."""
        terms = split_terms(texts)
        text_indices, window_indices, window_counts = _enumerate_windows(
            -(-terms.counts // LONG_WINDOW_WORDS)
        )
        max_scores = self._worst(
            terms,
            text_indices,
            window_indices * terms.counts[text_indices] // window_counts,
        )
        for shift in (0, SHORT_WINDOW_WORDS // 2):
            text_indices, window_indices, _ = _enumerate_windows(
                -(-(terms.counts + shift) // SHORT_WINDOW_WORDS)
            )
            starts = np.maximum(window_indices * SHORT_WINDOW_WORDS - shift, 0)
            # Normalise partial windows at either end of a text as full ones, so that words there are not overweighted.
            lengths = np.minimum(terms.counts[text_indices], SHORT_WINDOW_WORDS)
            max_scores = np.maximum(
                max_scores, self._worst(terms, text_indices, starts, lengths)
            )
        return pa.array(sigmoid(self.bias + max_scores))

    def _worst(
        self,
        terms: Words,
        text_indices: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each text's maximum weighted sum over the windows given by ``text_indices`` and word ``starts``."""
        windows = replace(
            terms,
            bounds=np.append(terms.bounds[text_indices] + starts, terms.bounds[-1]),
        )
        window_scores = compute_feature_rates(windows, self.features, lengths).times(
            self.weights, len(starts)
        )
        return np.maximum.reduceat(window_scores, run_bounds(text_indices)[:-1])


def _enumerate_windows(
    windows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, its index within that text, and that text's window count.

    ``windows`` is the number of windows per text. Every text gets at least one.
    """
    windows = np.maximum(windows, 1)
    text_indices = np.repeat(np.arange(len(windows)), windows)
    return (
        text_indices,
        concat_ranges(np.zeros_like(windows), windows),
        windows[text_indices],
    )


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the model on a sample from ``sample_labelled_documents``, deduplicated by text and label. Label 1 is toxic.

    Rows with a null id or label are dropped, and null texts are treated as empty. A text with no matching feature always
    scores below 0.5, so a model trained without toxic examples, such as on an empty table, flags nothing. Other columns
    are ignored, whatever their names.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label_column, training.sample_size, id_column, text_column
    )
    deduplicated_df = sample_df.select(
        coalesce("text", lit("")).alias("text"), "label"
    ).distinct()
    with staged(
        deduplicated_df.withColumn("example", xxhash64("text", "label"))
    ) as examples_df:
        example_labels = (
            examples_df.select("example", "label").toArrow().sort_by("example")
        )
        is_toxic = example_labels["label"].to_numpy()
        features = _select_features(
            examples_df, int(is_toxic.sum()), len(is_toxic), training
        )
        featurize = partial(_featurize_examples, features=features, training=training)
        entries = map_batches(
            examples_df,
            featurize,
            "example long, version int, feature int, value float",
        ).toArrow()

    entries = entries.sort_by([(name, "ascending") for name in entries.column_names])
    example_ids, versions, columns, values = (
        column.to_numpy() for column in entries.columns
    )
    rows = np.searchsorted(example_labels["example"].to_numpy(), example_ids)
    is_original = versions < 0
    feature_matrix = SparseMatrix(
        rows[is_original], columns[is_original], values[is_original]
    )
    counterfactual_deltas = SparseMatrix(
        (rows * training.swaps + versions)[~is_original],
        columns[~is_original],
        values[~is_original],
    )
    return ToxicityModel(
        features,
        *_fit(feature_matrix, is_toxic, counterfactual_deltas, len(features), training),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, preserving duplicates and all columns of any name."""
    return documents.filter(model.score(text_column) < threshold)


def compute_feature_rates(
    terms: Words, features: np.ndarray, lengths: np.ndarray | None = None
) -> SparseMatrix:
    """Return the ``[text, feature]`` matrix of frequencies, normalised by ``lengths`` or each text's word count."""
    hashes, text_indices = _hash_words_and_stems(terms)
    bitmap = np.zeros(_BITMAP_MASK + 1, bool)
    bitmap[features & _BITMAP_MASK] = True
    candidates = np.flatnonzero(bitmap[hashes & _BITMAP_MASK])
    columns = np.minimum(
        np.searchsorted(features, hashes[candidates]), len(features) - 1
    )
    is_match = features[columns] == hashes[candidates]
    entry_keys, counts = np.unique(
        text_indices[candidates[is_match]] << 32 | columns[is_match], return_counts=True
    )
    rates = (
        counts
        * _RATE_WORDS
        / (
            _PRIOR_WORDS
            + (terms.counts if lengths is None else lengths)[entry_keys >> 32]
        )
    )
    return SparseMatrix(
        entry_keys >> 32, entry_keys & 0xFFFFFFFF, np.minimum(rates, _MAX_RATE)
    )


def _hash_words_and_stems(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the 48-bit hash and text index of every word and stem (the first ``STEM_BYTES`` of a longer word)."""
    hashes = [terms.hashes]
    text_indices = [terms.owners]
    for stem_size in STEM_BYTES:
        long_words = np.flatnonzero(terms.ends - terms.starts > stem_size)
        hashes.append(
            ~hash_spans(
                terms.data,
                terms.starts[long_words],
                terms.starts[long_words] + stem_size,
            )
        )
        text_indices.append(terms.owners[long_words])
    return np.concatenate(hashes).view(np.int64) >> _TEXT_INDEX_BITS, np.concatenate(
        text_indices
    )


def _select_features(
    examples_df: DataFrame,
    num_toxic: int,
    num_examples: int,
    training: ToxicityTrainingConfig,
) -> np.ndarray:
    """Select the features associated with the toxic label, by a G-test on document frequencies in the whole sample."""
    if num_toxic in (0, num_examples):
        return np.zeros(0, np.int64)
    counts_df = map_batches(
        examples_df, _count_features, "feature long, texts long, toxic long"
    ).groupBy("feature")
    counts_df = counts_df.agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def deviance(text_count: Column, toxic_count: Column) -> Column:
        outcomes = (
            (toxic_count, num_toxic / num_examples),
            (text_count - toxic_count, 1 - num_toxic / num_examples),
        )
        return sum(
            when(
                observed > 0, 2 * observed * log(observed / (text_count * base_rate))
            ).otherwise(0)
            for observed, base_rate in outcomes
        )

    g_statistic = deviance(col("texts"), col("toxic")) + deviance(
        num_examples - col("texts"), num_toxic - col("toxic")
    )
    selected_df = counts_df.filter(
        col("toxic") * num_examples > col("texts") * num_toxic
    ).filter(g_statistic >= training.min_evidence)
    return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in iter_text_slices(batches):
        hashes, text_indices = _hash_words_and_stems(split_terms(batch["text"]))
        pairs = np.sort(hashes << _TEXT_INDEX_BITS | text_indices)
        hashes, text_indices = np.divmod(
            pairs[run_bounds(pairs)[:-1]], 1 << _TEXT_INDEX_BITS
        )
        bounds = run_bounds(hashes)
        yield hashes[bounds[:-1]], np.diff(bounds), segment_sums(
            batch["label"].to_numpy()[text_indices], bounds
        )


def _featurize_examples(
    batches: Iterator[pa.RecordBatch],
    features: np.ndarray,
    training: ToxicityTrainingConfig,
) -> Iterator[tuple]:
    """Yield each text's feature values as version -1, and the feature deltas for each counterfactual version."""
    identity_pattern = "|".join(
        re.escape(term) for row in training.identity_terms for term in row[1:]
    )
    for batch in iter_text_slices(batches):
        rows, columns, values = compute_feature_rates(
            split_terms(batch["text"]), features
        )
        yield batch["example"].take(rows), np.full(len(rows), -1), columns, values
        for example in batch.filter(
            pc.match_substring_regex(batch["text"], identity_pattern, ignore_case=True)
        ).to_pylist():
            original, *counterfactuals = generate_counterfactuals(
                example["text"], training.identity_terms, training.swaps
            ) or [""]
            for version, counterfactual in enumerate(counterfactuals):
                is_counterfactual, columns, values = compute_feature_rates(
                    split_terms(pa.array([original, counterfactual])), features
                )
                signed_values = np.where(is_counterfactual, values, -values)
                yield np.full(len(columns), example["example"]), np.full(
                    len(columns), version
                ), columns, signed_values


def _fit(
    feature_matrix: SparseMatrix,
    is_toxic: np.ndarray,
    counterfactual_deltas: SparseMatrix,
    num_features: int,
    training: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus the L2 penalty and the counterfactual logit pairing penalty."""
    weights = np.zeros(num_features)
    bias = np.full(1, -1.0)
    optimiser = Adam([weights, bias])
    for step in range(training.steps):
        errors = sigmoid(bias + feature_matrix.times(weights, len(is_toxic))) - is_toxic
        logit_deltas = counterfactual_deltas.times(
            weights, len(is_toxic) * training.swaps
        )
        gradient = (
            feature_matrix.transposed_times(errors, num_features)
            + 2 * training.shrinkage * weights
        )
        gradient += (
            2
            * training.fairness
            * counterfactual_deltas.transposed_times(logit_deltas, num_features)
        )
        optimiser.step(
            [gradient, errors.sum(keepdims=True)], 0.3 * (1 - step / training.steps)
        )
        np.maximum(weights, 0, out=weights)
        np.clip(bias, -12, -0.1, out=bias)
    return weights, float(bias[0])
