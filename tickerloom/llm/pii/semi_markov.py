"""A semi-Markov conditional random field. See Sarawagi and Cohen, 2004.

A segmentation splits a text into labelled entities of at most ``MAX_TOKENS`` tokens and single non-entity tokens. Its
score is the sum of its entities' feature weights, plus a transition weight for each pair of adjacent entities;
non-entity tokens score zero. Training maximises the conditional likelihood of the annotated segmentations, and decoding
finds the highest-scoring segmentation.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np

from tickerloom.llm.pii.patterns import Span
from tickerloom.llm.pii.segments import (
    FEATURE_SET_VERSION,
    MAX_TOKENS,
    Tokens,
    FeatureGroup,
)
from tickerloom.llm.words import factorize

Example = tuple[str, list[Span]]

_TOKENS_PER_BATCH = 32_768
_MEMO_BITS = 18
# Upper bound on the floating-point error from summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-3
_MINIBATCH_SIZE = 64
# Segments whose predicted probabilities are this close to their labels are skipped in the feature weight update.
_CONVERGENCE_TOLERANCE = 1e-4
# The untrained model predicts entities everywhere. Unclipped, those early gradients would shrink all later steps.
_GRADIENT_CLIP = 2


@dataclass(frozen=True)
class SemiMarkovModel:
    """Semi-Markov CRF parameters and inference.

    ``weights[i]`` holds one weight per entity kind for ``features[i]``. A final row of zeros covers unknown features.
    """

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    feature_set: int = 1

    def __post_init__(self):
        if self.feature_set != FEATURE_SET_VERSION:
            raise ValueError(
                "this model was trained on other features and would find nothing; train it again"
            )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the best segmentation of each text. The search is exact over all segments."""
        tokens, entities = Tokens(texts), []
        for batch_start in range(0, len(tokens.places), _TOKENS_PER_BATCH):
            entities += self.contenders(
                tokens, tokens.places[batch_start : batch_start + _TOKENS_PER_BATCH]
            )

        spans: list[list[Span]] = [[] for _ in texts]
        for end, start, kind, _ in viterbi_decode(sorted(entities), self.transitions):
            text_id = (
                np.searchsorted(tokens.text_starts, tokens.starts[start], side="right")
                - 1
            )
            offset = tokens.text_starts[text_id]
            spans[text_id].append(
                Span(
                    self.kinds[kind],
                    tokens.starts[start] - offset,
                    tokens.ends[end - 1] - offset,
                )
            )
        return spans

    def contenders(
        self, tokens: Tokens, places: range
    ) -> Iterator[tuple[int, int, int, float]]:
        """Return the (end, start, kind, score) entities starting in ``places`` that could be in a best segmentation.

        A segment's score is a sum over its feature groups, so summing each group's maximum over kinds gives an upper
        bound. Cache keys repeat often in prose, so most start positions are pruned outright and few segments need
        full feature extraction.
        """
        # Below this score, an entity loses to non-entity tokens even with the best transition on both sides.
        min_score = -2 * self.transitions.max(initial=0)
        window = np.arange(places.start, places.stop + MAX_TOKENS)
        opening, closing = (
            self._edge_ceiling(*get_groups(window))
            for get_groups in (tokens.opening_views, tokens.closing_views)
        )
        span_bounds = self._remembered(
            "reach", tokens.reaches(places), partial(self._best_spans, tokens, places)
        )
        start_bounds = (
            span_bounds
            + (opening + _forward_rolling_max(closing, MAX_TOKENS))[: len(places)]
        )

        starts, ends = tokens.candidates(
            places, np.flatnonzero(start_bounds > min_score - _ROUNDING_TOLERANCE)
        )
        upper_bounds = self._ceiling(tokens.span_view(starts, ends))
        upper_bounds += opening.take(starts - places.start) + closing.take(
            ends - places.start
        )
        unpruned = np.flatnonzero(upper_bounds > min_score - _ROUNDING_TOLERANCE)
        starts, ends = starts[unpruned], ends[unpruned]
        scores = self.scores_of(tokens.features(starts, ends))
        segments, kinds = np.nonzero(scores > min_score)
        return zip(
            *(
                column.tolist()
                for column in (
                    ends[segments],
                    starts[segments],
                    kinds,
                    scores[segments, kinds],
                )
            )
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return ``[segment, kind]`` scores for a ``[segment, template]`` matrix of row indices into ``weights``."""
        return sum(self.weights.take(column, axis=0) for column in rows.T)

    def scores_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return ``[segment, kind]`` scores for a ``[segment, template]`` matrix of feature hashes."""
        codes, unique_idx = _factorize_with_index(hashes.ravel())
        return self.scores(
            _lookup_feature_indices(self.features, hashes.ravel()[unique_idx])[
                codes
            ].reshape(hashes.shape)
        )

    def _ceiling(self, group: FeatureGroup) -> np.ndarray:
        """Return the maximum score over entity kinds for each row of a feature group."""
        return self._remembered(
            group.name,
            group.seen,
            lambda rows: self.scores_of(group.features(rows)).max(axis=1),
        )

    def _edge_ceiling(
        self, context: FeatureGroup, *word_groups: FeatureGroup
    ) -> np.ndarray:
        """Return an upper bound on the score of each segment boundary.

        There are too many distinct words to cache, so each is bounded by the maximum feature weight in its hash slot.
        """
        word_bounds = (
            self._slot_maxima.take(_cache_slots(group.features(slice(None)).ravel()))
            for group in word_groups
        )
        return self._ceiling(context) + sum(word_bounds)

    def _best_spans(
        self, tokens: Tokens, places: range, rows: np.ndarray
    ) -> np.ndarray:
        starts, ends = tokens.candidates(places, rows)
        max_scores = np.full(len(places), -np.inf, np.float32)
        np.maximum.at(
            max_scores,
            starts - places.start,
            self._ceiling(tokens.span_view(starts, ends)),
        )
        return max_scores[rows]

    def _remembered(
        self, name: str, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Look up ``keys`` in the named cache. ``compute`` receives one row index per distinct missing key."""
        (cached_keys, cached_values), slots = self._memos[name], _cache_slots(keys)
        result = cached_values.take(slots)
        misses = np.flatnonzero(cached_keys.take(slots) != keys)
        codes, unique_idx = _factorize_with_index(keys[misses])
        computed = compute(misses[unique_idx])
        write_slots, write_idx = np.unique(slots[misses[unique_idx]], return_index=True)
        result[misses], cached_keys[write_slots], cached_values[write_slots] = (
            computed[codes],
            keys[misses[unique_idx[write_idx]]],
            computed[write_idx],
        )
        return result

    @cached_property
    def _slot_maxima(self) -> np.ndarray:
        maxima = np.zeros(1 << _MEMO_BITS, np.float32)
        np.maximum.at(
            maxima, _cache_slots(self.features), self.weights[:-1].max(axis=1)
        )
        return maxima

    @cached_property
    def _memos(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """A fixed-size, direct-mapped cache per feature group, holding recent keys and their score upper bounds."""
        return defaultdict(_create_empty_cache)


def viterbi_decode(
    entities: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple]:
    """Return the Viterbi path through (end, start, kind, score) entities, which must be sorted by end.

    ``paths[i]`` holds the score and backpointer of the best path that ends with entity ``i``.
    ``prefix_best[i]`` holds the score and last entity of the best among the first ``i`` such paths and the empty path.
    """
    ends = [entity[0] for entity in entities]
    paths = []
    prefix_best = [(0.0, -1)]
    for index, (_, start, kind, score) in enumerate(entities):
        adjacent = range(bisect_left(ends, start), bisect_right(ends, start))
        incoming = (
            (paths[prev][0] + transitions[entities[prev][2], kind], prev)
            for prev in adjacent
        )
        prev_score, backpointer = max([prefix_best[adjacent.start], *incoming])
        paths.append((prev_score + score, backpointer))
        prefix_best.append(max(prefix_best[-1], (prev_score + score, index)))
    best_path, index = [], prefix_best[-1][1]
    while index >= 0:
        best_path.append(entities[index])
        index = paths[index][1]
    return best_path[::-1]


def forward_backward(
    lines: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``[segment, kind]`` marginals and expected transition counts with the forward-backward algorithm.

    Segment ``i`` covers tokens ``starts[i]:ends[i]`` of the short text with index ``lines[i]``.
    State 0 is a non-entity token and state ``k + 1`` is an entity of kind ``k``.
    """
    length = ends.max(initial=0)
    shape = (lines.max(initial=0) + 1, len(transitions) + 1)
    potentials = np.zeros((length, MAX_TOKENS, *shape))
    potentials[:, 0, :, 0] = 1
    potentials[starts, ends - starts - 1, lines, 1:] = exp_scores = np.exp(
        np.minimum(scores, 50, dtype=float)
    )
    exp_transitions = np.exp(np.pad(transitions, (1, 0)))

    forward, backward, incoming, outgoing = np.zeros(
        (4, length + MAX_TOKENS + 1, *shape)
    )
    forward[0, :, 0] = backward[length] = 1
    for token in range(length):
        incoming[token] = forward[token] @ exp_transitions
        forward[token + 1 : token + 1 + MAX_TOKENS] += (
            incoming[token] * potentials[token]
        )
    for token in reversed(range(length)):
        outgoing[token] = (
            potentials[token] * backward[token + 1 : token + 1 + MAX_TOKENS]
        ).sum(axis=0)
        backward[token] = outgoing[token] @ exp_transitions.T

    normalisers = forward[length].sum(axis=1, keepdims=True)
    marginals = (
        incoming[starts, lines, 1:]
        / normalisers[lines]
        * exp_scores
        * backward[ends, lines, 1:]
    )
    return (
        marginals,
        (
            np.tensordot(forward / normalisers, outgoing, axes=((0, 1), (0, 1)))
            * exp_transitions
        )[1:, 1:],
    )


def fit_semi_markov(
    examples: Sequence[Example], epochs: int = 3, learning_rate: float = 0.5
) -> SemiMarkovModel:
    """Maximise the conditional likelihood of short annotated texts with AdaGrad.

    Annotated spans that are not candidate segments can never be predicted, so they are treated as non-entity text.
    """
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    batches = [
        _TrainingBatch(chunk, kinds) for chunk in batched(examples, _MINIBATCH_SIZE)
    ]
    hashes, batch_counts = np.unique(
        np.concatenate([batch.hashes for batch in batches]), return_counts=True
    )
    features = hashes[batch_counts >= min(2, len(batches))]
    weights = np.zeros((len(features) + 1, len(kinds)), np.float32)
    transitions = np.zeros((len(kinds), len(kinds)))
    model = SemiMarkovModel(kinds, features, weights, transitions, FEATURE_SET_VERSION)

    weight_sq_grads = np.full_like(weights, 0.1)
    transition_sq_grads = np.ones_like(transitions)
    for batch in batches * epochs:
        rows = _lookup_feature_indices(features, batch.hashes)
        marginals, expected_counts = forward_backward(
            *batch.segments, model.scores(rows[batch.cells]), transitions
        )
        needs_update = (
            np.abs(batch.annotated - marginals).max(axis=1) > _CONVERGENCE_TOLERANCE
        )
        codes = batch.cells[needs_update]
        residuals = np.repeat(
            (batch.annotated - marginals)[needs_update].T, codes.shape[1], axis=1
        )
        gradients = np.column_stack(
            [np.bincount(codes.ravel(), residual, len(rows)) for residual in residuals]
        )
        gradients = gradients.clip(-_GRADIENT_CLIP, _GRADIENT_CLIP)
        weight_sq_grads[rows] += gradients**2
        weights[rows] += learning_rate * gradients / np.sqrt(weight_sq_grads[rows])
        weights[-1] = 0
        transition_sq_grads += (batch.transitions - expected_counts) ** 2
        transitions += (
            learning_rate
            * (batch.transitions - expected_counts)
            / np.sqrt(transition_sq_grads)
        )
    return model


class _TrainingBatch:
    """A minibatch of candidate segments with their features (``hashes[cells]``), labels and transition counts."""

    def __init__(self, examples: Sequence[Example], kinds: list[str]):
        tokens = Tokens([text for text, _ in examples])
        starts, ends = tokens.candidates(tokens.places)
        lines = (
            np.searchsorted(tokens.text_starts, tokens.starts[starts], side="right") - 1
        )
        line_offsets = starts[np.searchsorted(lines, lines)]
        self.segments = lines, starts - line_offsets, ends - line_offsets
        hashes = tokens.features(starts, ends)
        codes, unique_idx = _factorize_with_index(hashes.ravel())
        self.hashes = hashes.ravel()[unique_idx]
        self.cells = codes.astype(np.int32).reshape(hashes.shape)

        annotations = {
            (offset + span.start, offset + span.end): kinds.index(span.kind)
            for offset, (_, spans) in zip(tokens.text_starts.tolist(), examples)
            for span in spans
        }
        char_spans = zip(tokens.starts[starts].tolist(), tokens.ends[ends - 1].tolist())
        self.annotated = np.array([annotations.get(span, -1) for span in char_spans])[
            :, None
        ] == np.arange(len(kinds))
        entities, entity_kinds = np.nonzero(self.annotated)
        is_adjacent = ends[entities[:-1]] == starts[entities[1:]]
        self.transitions = np.zeros((len(kinds), len(kinds)))
        np.add.at(
            self.transitions,
            (entity_kinds[:-1][is_adjacent], entity_kinds[1:][is_adjacent]),
            1,
        )


def _cache_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _MEMO_BITS)).view(np.int64)


def _forward_rolling_max(values: np.ndarray, count: int) -> np.ndarray:
    """Return the maximum over each value and at least the next ``count`` values."""
    maxima = values.copy()
    for step in 1 << np.arange(count.bit_length()):
        maxima[:-step] = np.maximum(maxima[:-step], maxima[step:])
    return maxima


def _create_empty_cache() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(1 << _MEMO_BITS, np.uint64), np.full(
        1 << _MEMO_BITS, np.inf, np.float32
    )


def _factorize_with_index(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``factorize`` codes of ``values`` and the index of one occurrence of each code."""
    codes = factorize(values)
    unique_idx = np.empty(codes.max(initial=-1) + 1, np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _lookup_feature_indices(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``features`` array, or ``len(features)`` if it is missing."""
    indices = np.searchsorted(features, hashes)
    return np.where(
        features.take(indices, mode="clip") == hashes, indices, len(features)
    )
