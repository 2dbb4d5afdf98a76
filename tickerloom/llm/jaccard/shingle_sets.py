"""Build the shingle set of each text in a batch, as hashes for indexing or as collision-free ids for verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import (
    Words,
    mix64,
    factorize,
    dictionary_encode_words,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_words,
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored in a flat array. Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``, in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def tokens_of(self, set_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated tokens of the given sets."""
        return self.tokens[
            concat_ranges(self.bounds[set_indices], self.sizes[set_indices])
        ]


def build_hashed_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Encode each shingle as a 64-bit hash that is stable across batches."""
    words = split_words(pc.ascii_lower(texts))
    tokens = np.uint64(0)
    for column in _iter_shingle_columns(words, words.hashes, shingle_words):
        tokens = mix64(tokens + column)
    return _deduplicate_tokens(tokens, _count_shingles(words, shingle_words))


def build_exact_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Encode each distinct shingle as a small integer id that is unique within this batch."""
    words = split_words(pc.ascii_lower(texts))
    word_ids, vocabulary = dictionary_encode_words(words)
    tokens = 0
    for column in _iter_shingle_columns(words, word_ids + 1, shingle_words):
        tokens = factorize(tokens * (len(vocabulary) + 1) + column)
    return _deduplicate_tokens(tokens, _count_shingles(words, shingle_words))


def _count_shingles(words: Words, shingle_words: int) -> np.ndarray:
    """Count the shingles per text. A text with fewer than ``shingle_words`` words has one, or zero if it is blank."""
    return np.maximum(words.counts - shingle_words + 1, words.counts > 0)


def _iter_shingle_columns(
    words: Words, codes: np.ndarray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the word codes of all shingles, one array per word position. Short texts are zero-padded."""
    counts = _count_shingles(words, shingle_words)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_lengths = np.repeat(words.counts, counts)
    for position in range(shingle_words):
        yield codes.take(starts + position, mode="clip") * (position < text_lengths)


def _deduplicate_tokens(tokens: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    run_starts = run_bounds(np.repeat(np.arange(len(counts)), counts), tokens)[:-1]
    return ShingleSets(tokens[run_starts], np.searchsorted(run_starts, offsets))
