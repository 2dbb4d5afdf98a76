"""MinHash containment search for short items in long texts, on in-memory arrays within a single task.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long text even if it is fully contained. Items
are therefore partitioned by shingle count, and for each partition a text is sketched in windows of about that size.
The size bounds convert the containment threshold into a collision probability per hash function, which determines how
many collisions (votes) a candidate needs. Candidates are then verified against all shingles of the text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    segment_sums,
    split_terms,
)

LEAKS_SCHEMA = "array<struct<item_id long, shared_shingles long, item_shingles long>>"
NUM_HASH_FUNCTIONS = 64
MAX_WINDOW_SIZE = 64
# Matches one character from a script written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_MULTIPLIERS, _INCREMENTS = (
    np.random.default_rng(10).integers(
        1 << 32, size=(2, NUM_HASH_FUNCTIONS), dtype=np.uint32
    )
    | 1
)
_VOTE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    An item has leaked into a text that contains at least a ``threshold`` fraction of its distinct shingles, each
    ``shingle_words`` words long. A shorter item forms a single shingle and must appear in full.

    ``miss_rate`` is the false negative probability for an item exactly at the threshold, assuming ideal hash functions.
    Benchmarks up to ``block_bytes`` are broadcast. Larger ones use a distributed join, with identical results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    block_bytes: int = 64 << 20


def votes_needed(
    min_item_size: int, window_size: int, containment: ContainmentConfig
) -> int:
    """Return how many hash functions must collide with a text window, for items of ``min_item_size`` or more shingles.

    A hash function collides if the minimum over the item's and a window's shingles is an item shingle present in the
    text. This is independent of shingle position, so windows need not overlap and non-contiguous matches are found too.
    """
    collision_prob = (
        containment.threshold * min_item_size / (min_item_size + window_size - 1)
    )
    binomial_pmf = (
        math.comb(NUM_HASH_FUNCTIONS, votes)
        * collision_prob**votes
        * (1 - collision_prob) ** (NUM_HASH_FUNCTIONS - votes)
        for votes in range(NUM_HASH_FUNCTIONS)
    )
    return max(sum(cdf <= containment.miss_rate for cdf in accumulate(binomial_pmf)), 1)


class SizePartition:
    """MinHash signatures of similarly sized items, sorted per hash function, with a bitmap to prefilter lookups."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=1)
        self.items = items[order].astype(np.int32).ravel()
        self._values = np.take_along_axis(signatures, order, axis=1)
        self._mask = np.uint32((1 << min(len(items).bit_length() + 9, 18)) - 1)
        self._present = np.zeros((NUM_HASH_FUNCTIONS, self._mask + 1), bool)
        np.put_along_axis(self._present, signatures & self._mask, True, axis=1)

    def probe(
        self, hash_index: int, min_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching positions in ``min_hashes``, and the start and length of each one's range in ``items``."""
        positions = np.flatnonzero(
            self._present[hash_index].take(min_hashes & self._mask)
        )
        values = self._values[hash_index]
        starts, ends = (
            np.searchsorted(values, min_hashes[positions], side)
            for side in ("left", "right")
        )
        is_match = ends > starts
        return (
            positions[is_match],
            starts[is_match] + hash_index * len(values),
            (ends - starts)[is_match],
        )


class MinHashSketches:
    """The concatenated distinct shingles of a batch of items, and MinHash signatures for the ``usable`` (non-empty) ones.

    ``minima[hash_index, i]`` is the minimum hash of item ``usable[i]``, and ``windows[i]`` identifies its size partition.
    """

    def __init__(self, texts: pa.Array, containment: ContainmentConfig):
        terms = tokenize_terms(texts)
        self.own_lengths = np.clip(terms.counts, 1, containment.shingle_words)
        self.lengths = np.unique(self.own_lengths[terms.counts > 0]).tolist() or [
            containment.shingle_words
        ]
        shingles, offsets = build_shingles(terms, self.lengths, self.own_lengths)
        shingle_sets = [
            np.unique(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        self.sizes = np.array(
            [len(shingle_set) for shingle_set in shingle_sets], np.int64
        )
        self.shingles, self.starts = (
            np.concatenate([shingles[:0], *shingle_sets]),
            lengths_to_offsets(self.sizes)[:-1],
        )

        self.usable, shingles_u32 = np.flatnonzero(self.sizes), self.shingles.astype(
            np.uint32
        )
        usable_starts = self.starts[self.usable]
        self.minima = np.array(
            [
                np.minimum.reduceat(_permute(shingles_u32, i), usable_starts)
                for i in range(NUM_HASH_FUNCTIONS)
            ]
        )
        lower_bounds = 1 << np.log2(self.sizes[self.usable]).astype(int)
        self.windows = np.minimum(lower_bounds, MAX_WINDOW_SIZE)
        self.votes_needed = np.zeros(len(shingle_sets), np.int64)
        for size in np.unique(lower_bounds).tolist():
            min_votes = votes_needed(size, min(size, MAX_WINDOW_SIZE), containment)
            self.votes_needed[self.usable[lower_bounds == size]] = min_votes

    def least_under(self) -> np.ndarray:
        """Return a bitmask per shingle of the hash functions for which it is its item's minimum."""
        masks = np.zeros_like(self.shingles)
        shingles_u32 = self.shingles.astype(np.uint32)
        for hash_index, min_hashes in enumerate(self.minima):
            is_min = _permute(shingles_u32, hash_index) == np.repeat(
                min_hashes, self.sizes[self.usable]
            )
            masks[is_min] |= np.uint64(1 << hash_index)
        return masks


class ItemIndex:
    """In-memory index of benchmark items, holding their distinct shingles and their signatures by size partition."""

    def __init__(self, items: pa.Table, containment: ContainmentConfig):
        self._containment = containment
        self._item_ids = items["item_id"].combine_chunks()
        sketches = MinHashSketches(items["text"].combine_chunks(), containment)
        self._shingles = sketches.shingles
        self._starts = sketches.starts
        self._sizes = sketches.sizes
        self._lengths = sketches.lengths
        self._votes_needed = sketches.votes_needed
        self._partitions = {}
        for window in np.unique(sketches.windows).tolist():
            in_partition = sketches.windows == window
            self._partitions[window] = SizePartition(
                sketches.usable[in_partition], sketches.minima[:, in_partition]
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks for each text, as ``LEAKS_SCHEMA``."""
        shingles, offsets = build_shingles(tokenize_terms(texts), self._lengths)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_index, items in self._candidates(shingles, offsets):
            sizes = self._sizes[items]
            text_shingles = shingles[offsets[text_index] : offsets[text_index + 1]]
            is_present = np.isin(
                self._shingles[concat_ranges(self._starts[items], sizes)], text_shingles
            )
            shared_counts = segment_sums(is_present, lengths_to_offsets(sizes))
            is_leak = shared_counts / sizes >= self._containment.threshold
            leaks[text_index] += zip(
                self._item_ids.take(items[is_leak]).to_pylist(),
                shared_counts[is_leak],
                sizes[is_leak],
            )
        fields = dict.fromkeys(
            ("item_id", "shared_shingles", "item_shingles"), pa.int64()
        )
        return pa.array(leaks, pa.list_(pa.struct(fields)))

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(text index, item indices)`` for the items that reach their vote threshold, per size partition."""
        for window, (text_indices, starts, lengths) in self._agreements(
            shingles, offsets
        ).items():
            items = self._partitions[window].items
            for run_start, run_end in pairwise(run_bounds(text_indices).tolist()):
                votes = np.zeros(len(self._sizes), np.int64)
                for begin, end in pairwise(
                    run_start
                    + run_bounds(
                        np.cumsum(lengths[run_start:run_end]) // _VOTE_BATCH_SIZE
                    )
                ):
                    np.add.at(
                        votes,
                        items[concat_ranges(starts[begin:end], lengths[begin:end])],
                        1,
                    )
                if len(
                    candidates := np.flatnonzero(
                        (votes >= self._votes_needed) & (votes > 0)
                    )
                ):
                    yield text_indices[run_start], candidates

    def _agreements(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return, per partition, the distinct (text index, start, length) of item ranges that collide with a window."""
        columns, text_indices = _build_window_columns(
            shingles.astype(np.uint32), offsets
        )
        collisions = {window: [] for window in self._partitions}
        for hash_index in range(NUM_HASH_FUNCTIONS):
            min_hashes = _permute(columns, hash_index)
            for window, partition in self._partitions.items():
                while len(min_hashes) * window > MAX_WINDOW_SIZE:
                    min_hashes = np.minimum(min_hashes[::2], min_hashes[1::2])
                positions, starts, lengths = partition.probe(
                    hash_index, min_hashes.ravel()
                )
                collisions[window].append(
                    (text_indices.take(positions, mode="wrap"), starts, lengths)
                )
        return {
            window: np.unique(np.hstack(matches), axis=1)
            for window, matches in collisions.items()
        }


def tokenize_terms(texts: pa.Array) -> Words:
    return split_terms(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def build_shingles(
    terms: Words, lengths: Sequence[int], length_per_text: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the concatenated shingles of all texts and the per-text offsets.

    Each text is shingled at all ``lengths``, or only at its entry in ``length_per_text`` if that is given.
    """
    shingles_by_length = []
    for length in lengths:
        word_indices, shingles = terms.shingles(length)
        selection = (
            slice(None)
            if length_per_text is None
            else length_per_text[terms.owners[word_indices]] == length
        )
        shingles_by_length.append((word_indices[selection], shingles[selection]))
    word_indices, shingles = map(np.concatenate, zip(*shingles_by_length))
    order = np.argsort(word_indices, kind="stable")
    return shingles[order], np.searchsorted(word_indices[order], terms.bounds)


def compute_window_min_masks(
    shingles: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    windows: Sequence[int],
) -> np.ndarray:
    """Return ``[window, position]`` bitmasks of the hash functions for which a shingle is its text window's minimum."""
    columns, column_text_indices = _build_window_columns(
        shingles.astype(np.uint32), offsets
    )
    text_indices = offsets.searchsorted(positions, side="right") - 1
    column_offsets, rows = np.divmod(positions - offsets[text_indices], MAX_WINDOW_SIZE)
    used_columns, column_indices = np.unique(
        column_text_indices.searchsorted(text_indices) + column_offsets,
        return_inverse=True,
    )
    columns = columns[:, used_columns]
    masks = np.zeros((len(windows), len(positions)), np.uint64)
    for hash_index in range(NUM_HASH_FUNCTIONS):
        min_hashes = _permute(columns, hash_index)
        shingle_hashes = min_hashes[rows, column_indices]
        for window_masks, window in zip(masks, windows):
            while len(min_hashes) * window > MAX_WINDOW_SIZE:
                min_hashes = np.minimum(min_hashes[::2], min_hashes[1::2])
            window_masks[
                min_hashes[rows // window, column_indices] == shingle_hashes
            ] |= np.uint64(1 << hash_index)
    return masks


def _permute(values: np.ndarray, hash_index: int) -> np.ndarray:
    permuted = values * _MULTIPLIERS[hash_index]
    permuted += _INCREMENTS[hash_index]
    return permuted


def _build_window_columns(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column per ``MAX_WINDOW_SIZE`` shingles of a text, and each column's text index.

    A text's final column is padded with its last shingle.
    """
    column_counts = -(-np.diff(offsets) // MAX_WINDOW_SIZE)
    text_indices = np.repeat(np.arange(len(column_counts)), column_counts)
    starts = offsets[text_indices] + MAX_WINDOW_SIZE * concat_ranges(
        np.zeros_like(column_counts), column_counts
    )
    return (
        shingles[
            np.minimum(
                starts + np.arange(MAX_WINDOW_SIZE)[:, None],
                offsets[text_indices + 1] - 1,
            )
        ],
        text_indices,
    )
