"""Hamming distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into ``m`` parts, with thresholds of at least -1 that sum to ``distance - m + 1``. Any fingerprint
within ``distance`` of a query is then within the threshold in at least one part. Each query picks the thresholds that
minimise its expected candidate count, so it can skip a skewed part (-1) and search the others with a larger radius.
See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode

from tickerloom.llm.tasks import aggregate_batch_counts, map_batches
from tickerloom.runtime import materialize

FINGERPRINT_BITS = 64
# Candidate counts are estimated from exact histograms of at most this many bits, assumed to be independent.
_HISTOGRAM_BITS = 11
_HISTOGRAM_BINS = 1 << _HISTOGRAM_BITS
_QUERY_BATCH_SIZE = 2048
_PROBES_PER_PART = 1024


@dataclass(frozen=True)
class BitLayout:
    """The bit positions and distance histograms of each part. In each histogram, ``shares[value, d]`` is the fraction
    of all ``size`` fingerprints that differ from ``value`` in exactly ``d`` of the histogram's bits.
    """

    parts: list[list[int]]
    shares: list[list[np.ndarray]]
    size: int
    distance: int

    def costs(self, queries: np.ndarray) -> np.ndarray:
        """Return the probe count plus the expected candidate count, indexed by ``[part, threshold + 1, query]``."""
        costs = np.zeros((len(self.parts), self.distance + 2, len(queries)))
        for part_index, (part, histograms) in enumerate(zip(self.parts, self.shares)):
            distance_pmf = np.eye(self.distance + 1)[:, :1]
            for bits, histogram in zip(_split_histogram_bits(part), histograms):
                group_pmf = histogram[_extract_bits(queries, bits)].T
                distance_pmf = [
                    sum(distance_pmf[d - e] * group_pmf[e] for e in range(d + 1))
                    for d in range(len(group_pmf))
                ]
            probe_counts = np.array(
                [
                    _hamming_ball_size(len(part), threshold)
                    for threshold in range(self.distance + 1)
                ],
                float,
            )
            probe_counts[probe_counts > _PROBES_PER_PART] = np.inf
            costs[part_index, 1:] = probe_counts[:, None] + self.size * np.cumsum(
                distance_pmf, axis=0
            )
        return costs


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = 4096
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``distance``, as ``node`` and a smaller ``neighbour``.

    A pair may appear once per matching part. Buckets with more than ``max_bucket_rows`` rows are split on additional
    bits before pairwise comparison, with no loss of recall. ``fingerprints`` is scanned several times.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the distance must lie between 0 and {FINGERPRINT_BITS // 4 - 1}"
        )
    fingerprints = fingerprints.select("fingerprint")
    layout = fit_bit_layout(fingerprints, distance)
    schema = "mask long, key long, fingerprint long, is_entry boolean, is_probe boolean"
    rows = map_batches(
        fingerprints, partial(_generate_entries_and_probes, layout=layout), schema
    )
    rows = _split_large_buckets(
        rows, {_mask(part) for part in layout.parts}, distance, max_bucket_rows
    )

    probes = rows.filter("is_probe").select(
        "mask", "key", col("fingerprint").alias("node")
    )
    entries = rows.filter("is_entry").select(
        "mask", "key", col("fingerprint").alias("neighbour")
    )
    match_condition = f"neighbour < node AND bit_count(node ^ neighbour) <= {distance}"
    return (
        probes.join(entries, ["mask", "key"])
        .filter(match_condition)
        .select("node", "neighbour")
    )


def fit_bit_layout(fingerprints: DataFrame, distance: int) -> BitLayout:
    """Group the bits by their correlation across all fingerprints, then build histograms of each group's values."""
    pair_counts = aggregate_batch_counts(
        fingerprints, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    size = max(int(pair_counts[-1]), 1)
    parts = group_correlated_bits(
        pair_counts[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / size,
        choose_part_count(size, distance),
    )

    groups = [bits for part in parts for bits in _split_histogram_bits(part)]
    value_counts = aggregate_batch_counts(
        fingerprints,
        partial(_count_values, groups=groups),
        len(groups) * _HISTOGRAM_BINS,
    )
    bin_distances = np.bitwise_count(
        np.bitwise_xor.outer(*[np.arange(_HISTOGRAM_BINS, dtype=np.uint16)] * 2)
    )
    histograms = value_counts.reshape(-1, _HISTOGRAM_BINS).astype(np.float32) / size
    distance_pmfs = iter(
        np.stack(
            [histograms @ (bin_distances == d) for d in range(distance + 1)], axis=2
        )
    )
    return BitLayout(
        parts,
        [[next(distance_pmfs) for _ in _split_histogram_bits(part)] for part in parts],
        size,
        distance,
    )


def choose_part_count(size: int, distance: int) -> int:
    """Return the lowest-cost number of parts, assuming uniform bits. Larger tables need fewer, wider parts."""

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        probe_counts = [
            _hamming_ball_size(
                -(-FINGERPRINT_BITS // parts), (distance - part) // parts
            )
            for part in range(parts)
        ]
        return (
            sum(probe_counts) * (1 + size / 2**width)
            if max(probe_counts) <= _PROBES_PER_PART
            else math.inf
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into parts of near-equal width.

    ``cooccurrence[i, j]`` is the fraction of rows with both bits set. Grouping concentrates skew in a few parts that a
    query can skip, instead of spreading it across all of them.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = (
        np.abs(cooccurrence - np.outer(means, means))
        / np.outer(stddevs, stddevs)
        * (1 - np.eye(FINGERPRINT_BITS))
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for part_index in range(parts):
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < (FINGERPRINT_BITS + part_index) // parts:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        groups.append(part)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the ``[part, query]`` thresholds that minimise total ``BitLayout.costs`` under the pigeonhole constraint.

    Solved by dynamic programming: a threshold ``t`` uses ``t + 1`` units of a budget of ``distance + 1``, and
    ``min_costs[budget]`` is the minimum cost of allocating that many units to the parts processed so far.
    """
    num_parts, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(num_levels)[:, None], (num_levels, num_queries))
    ]
    for part in range(1, num_parts):
        options = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    units = np.zeros((num_parts, num_queries), int)
    remaining = np.full(num_queries, num_levels - 1)
    for part in reversed(range(num_parts)):
        units[part] = choices[part][remaining, np.arange(num_queries)]
        remaining -= units[part]
    return units - 1


def _generate_entries_and_probes(
    batches: Iterator[pa.RecordBatch], layout: BitLayout
) -> Iterator[tuple]:
    """Yield, per fingerprint and part, an index entry under its own key and probes for all keys within its threshold."""
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch["fingerprint"][start : start + _QUERY_BATCH_SIZE].to_numpy()
            for part, thresholds in zip(
                layout.parts, allocate_thresholds(layout.costs(queries))
            ):
                mask = _mask(part)
                yield np.full(len(queries), mask), queries & mask, queries, np.ones(
                    len(queries), bool
                ), thresholds >= 0
                for radius in range(1, thresholds.max() + 1):
                    flip_masks = np.array(
                        [_mask(bits) for bits in combinations(part, radius)]
                    )
                    active_queries = queries[thresholds >= radius]
                    keys = np.bitwise_xor.outer(
                        active_queries & mask, flip_masks
                    ).ravel()
                    is_probe = np.ones(len(keys), bool)
                    yield np.full(len(keys), mask), keys, np.repeat(
                        active_queries, len(flip_masks)
                    ), ~is_probe, is_probe


def _split_large_buckets(
    rows: DataFrame, masks: set[int], distance: int, max_bucket_rows: int
) -> DataFrame:
    """Repeatedly split oversized buckets until none remain.

    The bits outside a bucket's mask are split into ``distance + 1`` blocks, so any pair within ``distance`` matches
    exactly on at least one. Each row is rebucketed once per block. A bucket with at most ``distance`` unmasked bits is
    inherently small.
    """
    bucket_keys, finalized = ["mask", "key"], []
    while blocks_by_mask := {
        mask: blocks
        for mask in masks
        if (blocks := _split_unmasked_bits(mask, distance + 1))
    }:
        bucket_sizes = (
            rows.filter(col("mask").isin(*blocks_by_mask)).groupBy(bucket_keys).count()
        )
        large_buckets = materialize(
            bucket_sizes.filter(col("count") > max_bucket_rows).select(bucket_keys),
            "large-buckets",
        )
        if large_buckets.isEmpty():
            break
        finalized.append(rows.join(large_buckets, bucket_keys, "left_anti"))
        blocks = rows.sparkSession.createDataFrame(
            blocks_by_mask.items(), "mask long, blocks array<long>"
        )
        rebucketed = rows.join(large_buckets, bucket_keys, "left_semi").join(
            broadcast(blocks), "mask"
        )
        rebucketed = rebucketed.withColumn("block", explode("blocks")).selectExpr(
            "mask | block AS mask",
            "key | (fingerprint & block) AS key",
            "fingerprint",
            "is_entry",
            "is_probe",
        )
        rows = materialize(rebucketed, "split-buckets")
        masks = {
            mask | block for mask, blocks in blocks_by_mask.items() for block in blocks
        }
    return reduce(DataFrame.unionByName, finalized, rows)


def _split_unmasked_bits(mask: int, count: int) -> list[int]:
    unmasked_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return (
        [_mask(unmasked_bits[offset::count]) for offset in range(count)]
        if len(unmasked_bits) >= count
        else []
    )


def _count_bit_pairs(table: np.ndarray, batch: pa.RecordBatch) -> None:
    bits = (
        batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
    ).astype(float)
    table += np.append(bits.T @ bits, len(bits)).astype(np.int64)


def _count_values(
    table: np.ndarray, batch: pa.RecordBatch, groups: list[list[int]]
) -> None:
    values = batch["fingerprint"].to_numpy()
    table += np.concatenate(
        [
            np.bincount(_extract_bits(values, bits), minlength=_HISTOGRAM_BINS)
            for bits in groups
        ]
    )


def _split_histogram_bits(part: list[int]) -> list[list[int]]:
    return [
        bits.tolist()
        for bits in np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))
    ]


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _mask(bits) -> int:
    """Return the bitmask for ``bits`` as a signed 64-bit integer, matching how Spark stores fingerprints."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))
