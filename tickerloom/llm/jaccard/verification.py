"""Verify cells of candidates by exact shingle comparison and emit graph edges.

Each cell is verified in tiles of bounded size. A tile returns one row per member with the leader (representative) of
its local cluster, so the output stays linear even when all members are similar.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.jaccard.segments import JaccardSimilarity
from tickerloom.llm.jaccard.shingle_sets import ShingleSets, build_exact_sets
from tickerloom.llm.tasks import map_batches, get_shuffle_partitions
from tickerloom.llm.words import mix64, lengths_to_offsets, segment_sums
from tickerloom.runtime import materialize

# Fixed per-member overhead added to the text size, so that blocks of short texts are also bounded.
MEMBER_BYTES = 512
_PARITY_BITS_PER_SHINGLE = 4


def find_verified_edges(
    cells: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``neighbour`` that connect every pair of similar members in a cell.

    ``cells`` holds distinct ``pivot`` and ``node`` pairs, and ``texts`` holds each node's ``text``. Large cells are
    split into blocks, each of which is compared with the pivot. Members that reach the pivot are already connected, so
    only the unmatched members need to be compared with the other blocks.
    """
    weights = texts.select(
        "node", (octet_length("text") + MEMBER_BYTES).alias("weight")
    )
    members = _assign_blocks(
        cells.filter("node <> pivot").join(weights, "node"), "block", block_bytes
    )
    pivots = members.select("pivot", "block", col("pivot").alias("node")).distinct()
    seats = (
        members.select(pivots.columns)
        .union(pivots)
        .withColumns({"stray_block": lit(0), "asks": lit(True)})
    )
    leaders = _leaders(seats, texts, similarity)

    unmatched_keys = leaders.filter("leader <> pivot").select("pivot", "node")
    unmatched = materialize(
        members.filter("blocks > 1")
        .join(unmatched_keys, ["pivot", "node"])
        .drop("block"),
        "strays",
    )
    if not unmatched.isEmpty():
        unmatched = _assign_blocks(unmatched, "stray_block", block_bytes)
        cell_members = salted_join(
            members,
            unmatched.select("pivot", "stray_blocks").distinct(),
            ["pivot"],
            spread_by=["node"],
        )
        queries = unmatched.select(
            "pivot",
            "node",
            "stray_block",
            _explode_block_ids("block"),
            lit(True).alias("asks"),
        )
        targets = cell_members.select(
            "pivot",
            "node",
            _explode_block_ids("stray_block"),
            "block",
            lit(False).alias("asks"),
        )
        leaders = leaders.union(_leaders(queries.union(targets), texts, similarity))
    edges = leaders.filter("node <> leader")
    return edges.selectExpr(
        "greatest(node, leader) AS node", "least(node, leader) AS neighbour"
    ).distinct()


def _assign_blocks(members: DataFrame, name: str, block_bytes: int) -> DataFrame:
    """Add each member's block id as column ``{name}`` and its cell's block count as column ``{name}s``."""
    members = materialize(members, "cell-members")
    block_count = ceil(F.sum("weight") / block_bytes).cast("int").alias(f"{name}s")
    cell_sizes = members.groupBy("pivot").agg(count("*").alias("count"), block_count)
    joined = salted_join(
        members,
        cell_sizes.drop("count"),
        ["pivot"],
        spread_by=["node"],
        sizes=cell_sizes,
    )
    return materialize(
        joined.withColumn(name, pmod(xxhash64("node"), f"{name}s").cast("int")),
        "cell-blocks",
    )


def _explode_block_ids(name: str) -> Column:
    return explode(sequence(lit(0), col(f"{name}s") - 1)).alias(name)


def _leaders(
    seats: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    tile_key = ["pivot", "block", "stray_block"]
    tiles = (
        seats.join(texts.select("node", "text"), "node")
        .repartition(get_shuffle_partitions(seats), *tile_key)
        .groupBy(*tile_key)
        .agg(collect_list(struct("node", "asks", "text")).alias("members"))
    )
    leaders = map_batches(
        tiles,
        partial(_cluster_tiles, similarity=similarity),
        "pivot long, node long, leader long",
    )
    return materialize(leaders, "tile-leaders")


def _cluster_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    for batch in filter(len, batches):
        results = []
        for pivot, members in zip(batch["pivot"].to_pylist(), batch["members"]):
            nodes, is_query, texts = members.values.flatten()
            nodes = nodes.to_numpy()
            is_query = is_query.to_numpy(zero_copy_only=False)
            order = np.lexsort([nodes, nodes != pivot])
            leaders = _assign_leaders(
                build_exact_sets(texts, similarity.shingle_words),
                order[is_query[order]],
                similarity,
            )
            results.append([np.full(len(nodes), pivot), nodes, nodes[leaders]])
        yield tuple(np.concatenate(results, axis=1))


def _assign_leaders(
    sets: ShingleSets, queries: np.ndarray, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return each set's cluster leader after comparing every query set with all sets outside its cluster.

    The first query is always the leader of its cluster. The Hamming distance between two parity sketches is a lower
    bound on the symmetric difference of their sets, which prunes most exact comparisons.
    """
    leaders = np.arange(len(sets.sizes))
    sketches = _build_parity_sketches(sets)
    in_query = np.zeros(sets.tokens.max() + 1, bool)
    for query in queries:
        candidates = np.flatnonzero(leaders != leaders[query])
        size_sums = sets.sizes[candidates] + sets.sizes[query]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[query]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            similarity.holds((size_sums - distances) // 2, size_sums)
        ]
        if not len(candidates):
            continue
        query_tokens = sets.tokens[sets.bounds[query] : sets.bounds[query + 1]]
        in_query[query_tokens] = True
        overlaps = segment_sums(
            in_query[sets.tokens_of(candidates)],
            lengths_to_offsets(sets.sizes[candidates]),
        )
        in_query[query_tokens] = False
        matches = candidates[
            similarity.holds(overlaps, sets.sizes[candidates] + len(query_tokens))
        ]
        leaders[np.isin(leaders, leaders[matches])] = leaders[query]
    return (
        np.where(leaders == leaders[queries[0]], queries[0], leaders)
        if len(queries)
        else leaders
    )


def _build_parity_sketches(sets: ShingleSets) -> np.ndarray:
    num_sets = len(sets.sizes)
    width = len(sets.tokens) * _PARITY_BITS_PER_SHINGLE // (64 * num_sets) + 1
    hashes = mix64(sets.tokens.astype(np.uint64))
    buckets = (
        np.repeat(np.arange(num_sets) * width, sets.sizes)
        + (hashes >> 6).astype(np.int64) % width
    )
    sketches = np.zeros(num_sets * width, np.uint64)
    np.bitwise_xor.at(sketches, buckets, np.uint64(1) << (hashes & 63))
    return sketches.reshape(num_sets, width)
