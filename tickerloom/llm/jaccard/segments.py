"""Partition the shingle universe into segments, with a separate partitioning for each band of set sizes.

Two similar sets differ in at most ``budget`` shingles, a bound derived from the size of the smaller set. They are
compared in that set's band, which has more segments than the budget, so by the pigeonhole principle some segments must
match. A set's subset in a segment is identified by its signature, the sum of its hashes, so deleting a shingle takes a
single subtraction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.jaccard.shingle_sets import ShingleSets, build_hashed_sets
from tickerloom.llm.tasks import to_binary_array, iter_text_slices
from tickerloom.llm.words import mix64, lengths_to_offsets, concat_ranges

SET_DESCRIPTOR_SCHEMA = "struct<size:long, digest:binary, bands:array<struct<band:int, budget:int, signatures:array<long>>>>"
ENTRIES_SCHEMA = (
    "node long, band int, spare int, segment int, signature long, shortened boolean"
)

# Maximum set size of each band. Each bound is 25% above the previous one, and the last exceeds any possible text size.
_BAND_UPPER_BOUNDS = np.unique(
    np.array([5**exponent // 4**exponent for exponent in range(100)])
)
# Add segments beyond the required minimum so that a few chance matches on small subsets do not produce a candidate.
_SHINGLES_PER_EXTRA_SEGMENT = 500


class _SegmentedSets(NamedTuple):
    """Sets that are each segmented for one band. ``homes`` maps each of the ``tokens`` to its ``signatures`` index."""

    budgets: np.ndarray
    segment_counts: np.ndarray
    signatures: np.ndarray
    tokens: np.ndarray
    homes: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """An inclusive Jaccard similarity threshold, in ``percent``, for sets of ``shingle_words``-word shingles."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def holds(self, intersection_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def budget(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets if the smaller has at most ``size`` shingles."""
        return size * (100 - self.percent) // self.percent


def describe(texts: pa.Array, similarity: JaccardSimilarity) -> pa.Array:
    """Return a ``SET_DESCRIPTOR_SCHEMA`` struct per text: set size, 128-bit digest and signatures per eligible band.

    Empty sets have a null digest. Bands with a zero budget are omitted because only identical sets could match there.
    """
    sets = build_hashed_sets(texts, similarity.shingle_words)
    min_bands = np.searchsorted(
        _BAND_UPPER_BOUNDS, -(-sets.sizes * similarity.percent // 100)
    )
    band_counts = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes) - min_bands + 1
    set_indices = np.repeat(np.arange(len(texts)), band_counts)
    bands = concat_ranges(min_bands, band_counts)
    has_budget = (
        similarity.budget(
            np.minimum(sets.sizes[set_indices], _BAND_UPPER_BOUNDS[bands])
        )
        > 0
    )
    set_indices = set_indices[has_budget]
    bands = bands[has_budget]

    subsets = _segment_sets(sets, set_indices, bands, similarity)
    signatures = pa.ListArray.from_arrays(
        lengths_to_offsets(subsets.segment_counts), subsets.signatures.view(np.int64)
    )
    band_structs = pa.StructArray.from_arrays(
        [bands, subsets.budgets, signatures], ["band", "budget", "signatures"]
    )
    digest_halves = np.column_stack(
        [
            _sum_segment_hashes(sets.tokens, sets.bounds),
            _sum_segment_hashes(mix64(sets.tokens), sets.bounds),
        ]
    )
    digests = pc.if_else(
        sets.sizes > 0,
        to_binary_array(digest_halves.ravel(), 2 * np.arange(len(texts) + 1)),
        None,
    )
    bands_per_text = pa.ListArray.from_arrays(
        np.searchsorted(set_indices, np.arange(len(texts) + 1)), band_structs
    )
    return pa.StructArray.from_arrays(
        [sets.sizes, digests, bands_per_text], ["size", "digest", "bands"]
    )


def index_entries(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    """Yield inverted index entries (``ENTRIES_SCHEMA``) for batches of ``node``, ``text`` and ``bands``.

    Each subset is indexed in full and with each shingle deleted. A set can probe each segment at depth 1 (exact match)
    or 2 (one shingle apart), and its depths must sum to more than its budget. ``spare`` is how many probes it may skip.
    """
    for batch in iter_text_slices(batches):
        set_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["bands"]).to_numpy()
        )
        bands = batch["bands"].flatten().to_numpy()
        subsets = _segment_sets(
            build_hashed_sets(batch["text"], similarity.shingle_words),
            set_indices,
            bands,
            similarity,
        )
        segment_counts = subsets.segment_counts
        num_subsets = len(subsets.signatures)
        subset_indices = np.concatenate([np.arange(num_subsets), subsets.homes])
        set_band_indices = np.repeat(np.arange(len(bands)), segment_counts)[
            subset_indices
        ]
        yield (
            batch["node"].to_numpy()[set_indices][set_band_indices],
            bands[set_band_indices],
            (2 * segment_counts - subsets.budgets - 1).astype(np.int32)[
                set_band_indices
            ],
            (
                subset_indices - lengths_to_offsets(segment_counts)[set_band_indices]
            ).astype(np.int32),
            np.concatenate(
                [subsets.signatures, subsets.signatures[subsets.homes] - subsets.tokens]
            ).view(np.int64),
            np.arange(len(subset_indices)) >= num_subsets,
        )


def _segment_sets(
    sets: ShingleSets,
    set_indices: np.ndarray,
    bands: np.ndarray,
    similarity: JaccardSimilarity,
) -> _SegmentedSets:
    max_sizes = _BAND_UPPER_BOUNDS[bands]
    sizes = sets.sizes[set_indices]
    tokens = sets.tokens_of(set_indices)
    counts = similarity.budget(max_sizes) + 2 + max_sizes // _SHINGLES_PER_EXTRA_SEGMENT
    offsets = lengths_to_offsets(counts)
    # The high bits of a hash select its segment, so each subset is a contiguous slice of the sorted set.
    subset_indices = np.repeat(offsets[:-1], sizes) + (
        (tokens >> 36).astype(np.int64) * np.repeat(counts, sizes) >> 28
    )
    segment_seeds = mix64(
        concat_ranges(bands.astype(np.int64) + 1 << 40, counts).astype(np.uint64)
    )
    signatures = segment_seeds + _sum_segment_hashes(
        tokens, lengths_to_offsets(np.bincount(subset_indices, minlength=offsets[-1]))
    )
    return _SegmentedSets(
        similarity.budget(np.minimum(sizes, max_sizes)),
        counts,
        signatures,
        tokens,
        subset_indices,
    )


def _sum_segment_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[bounds])
