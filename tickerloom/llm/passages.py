"""Substring deduplication: find passages that are exact or near duplicates of text in a document with a smaller id.

1. Generate a few seeds at each word, using shapes that every passage is guaranteed to match (see ``seeding``). Join
   each seed to its first occurrence in the corpus, so the number of matches for a passage is linear rather than
   quadratic in the number of documents that contain it.
2. Chain the matches of each document pair in order, with a gap penalty.
3. Fetch and align the word blocks around each chain. Chains in the same blocks share one fetch, because recurring
   text produces one chain per occurrence.
4. Joining to first occurrences can miss a duplicate whose seeds first occur in texts that contain only fragments of
   it. An exact duplicate still has a passage-length seed, so align just enough of those to cover what is unresolved.
5. A missed near duplicate appears as a region that is dense in previously seen seeds but has no passage. Shuffle these
   regions, with their words, by the first source of their seeds. Compare each with all earlier regions in its group,
   earliest first, until passages cover its seeds or no candidates remain. Emit only the pairs that share a passage.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    pmod,
    posexplode,
    rank,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.chaining import (
    Alignment,
    Match,
    Threshold,
    align_chain,
    best_chains,
    covering_matches,
)
from tickerloom.llm.excerpts import Excerpts
from tickerloom.llm.hot_keys import (
    shared_ids,
    split_by_id,
    salted_join,
    with_hot_key_salt,
)
from tickerloom.llm.parcels import pack, unpack
from tickerloom.llm.prefilter import bloom_prefilter
from tickerloom.llm.seeding import (
    Anchors,
    Bundle,
    SeedShapes,
    anchored_bundles,
    map_bundles,
    stable_order,
)
from tickerloom.llm.tasks import (
    to_binary_array,
    select_id_and_text,
    map_batches,
    get_shuffle_partitions,
)
from tickerloom.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_words,
)
from tickerloom.runtime import materialize, session_settings, distribute_library, staged

PASSAGES_SCHEMA = "doc_id long, start int, end int, source_doc_id long, source_start int, source_end int, edits int"
# All chains in a row share ``blocks``: the first and last block of the document, followed by those of its source.
_CHAINS_SCHEMA = "doc_id long, source_doc_id long, blocks array<long>, chains array<array<array<int>>>"
# Anchors are encoded as ``position << 32 | source_position``.
_PAIRS_SCHEMA = "doc_id long, source_doc_id long, anchors array<long>"
_REGIONS_SCHEMA = "first_source long, doc_id long, offset long, words binary, seeds binary, is_open boolean, untried array<long>"
_BLOCK_WORDS = 256
# Regions with the same first source are hashed into parts of about this size. A task holds two parts at a time.
_PART_BYTES = 4 << 20
# Each batch of a region's candidate sources grows by this factor, up to a limit of ``_WORDS_PER_BATCH`` words.
_SOURCE_GROWTH_FACTOR = 8
_WORDS_PER_BATCH = 1 << 18
# Every step is materialized, so Spark can delete its shuffle files as soon as it completes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PassageConfig:
    """Settings for duplicate passage detection.

    A passage has at least ``min_words`` words, and matching words make up at least ``min_identity`` of its alignment.
    ``gap_cost`` is the penalty per skipped word, relative to a score of 1 per matched word. With the defaults, the
    seeds a passage shares with its source span at least ``least_span`` words, wherever its edits fall. A lower
    ``min_identity`` needs a smaller ``seed_words`` to keep this guarantee.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    gap_cost: float = 0.02

    @property
    def shapes(self) -> SeedShapes:
        return SeedShapes(self.seed_words, self.min_words)

    @property
    def threshold(self) -> Threshold:
        return Threshold(self.min_words, 1 - self.min_identity)

    @property
    def edit_cost(self) -> float:
        """Edit penalty at which an alignment with exactly ``min_identity`` scores zero."""
        return round(self.min_identity / max(1 - self.min_identity, 1e-9), 6)

    @property
    def reach(self) -> int:
        """Maximum source length, in words, of a minimum-length passage."""
        return math.ceil(self.min_words / self.min_identity)

    @property
    def least_span(self) -> int:
        """Minimum number of words that shared seeds must span. Anything shorter is treated as a common phrase."""
        return min(2 * self.seed_words - 2, self.min_words)

    @property
    def crowd(self) -> float:
        """Number of words that previously seen seeds must cover for a window of ``min_words`` to count as dense.

        This is half the minimum number of matching words in a passage.
        """
        return self.min_words * self.min_identity / 2


def find_repeated_passages(
    documents: DataFrame,
    repeats: PassageConfig = PassageConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each passage that duplicates an earlier text, as ``PASSAGES_SCHEMA`` plus ``n_words`` and ``identity``.

    Positions are zero-based, end-exclusive word offsets, with words split on ASCII whitespace. Matching is
    case-insensitive. Every word of an exact duplicate of at least ``min_words`` is covered by a passage. The source is
    the matching document with the smallest id among the candidates checked. Passages may overlap, and a tandem repeat
    longer than its source is reported as several. Duplicates within a single document are not reported. A passage
    starts and ends with matching words, and neither end has more edits than matches. Words are aligned on 16 bits of
    their hash, so one substitution in 65,536 is missing from ``edits``.

    Null and empty texts have no passages, and very long texts are searched in full. Rows with a null id are ignored.
    Duplicate rows count once, and if an id has several distinct texts, the lexicographically greatest is used. Empty
    input returns no rows. Other columns are ignored, regardless of their names.
    """
    texts = _deduplicate_by_id(
        select_id_and_text(documents, id_column, text_column)
    ).dropna()
    with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        bundles = anchored_bundles(texts, repeats.shapes)
        chain_fn = partial(_build_first_source_chains, repeats=repeats)
        with staged(
            map_batches(
                bundles.drop("vocabulary", "words"),
                chain_fn,
                f"{_CHAINS_SCHEMA}, exact boolean",
            )
        ) as chains:
            passages = _align_passages(
                chains.filter("NOT exact").drop("exact"), bundles, repeats
            )
            passages = _add_missed_passages(
                passages, chains.filter("exact").drop("exact"), bundles, repeats
            )

    pair_window = Window.partitionBy("doc_id", "source_doc_id").orderBy(
        "start", desc("end"), *passages.columns
    )
    max_prev_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = (
        passages.withColumn("reached", max_prev_end)
        .filter("end > coalesce(reached, 0)")
        .drop("reached")
    )
    source_rank = rank().over(
        Window.partitionBy("doc_id", "start", "end").orderBy("source_doc_id")
    )
    earliest_source_df = (
        outermost_df.withColumn("rank", source_rank).filter("rank = 1").drop("rank")
    )
    length = col("end") - col("start")
    source_length = col("source_end") - col("source_start")
    identity = 1 - col("edits") / greatest(length, source_length)
    return earliest_source_df.withColumns({"n_words": length, "identity": identity})


def remove_passages(
    documents: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove ``passages`` and their trailing whitespace from ``documents``, leaving other texts unchanged."""
    distribute_library(documents.sparkSession)
    rows = documents.select(
        struct("*").alias("row"), col(id_column).cast("long").alias("doc_id")
    )
    cleaned_text = arrow_udf(_remove_spans, "string")(col("row")[text_column], "spans")
    rows = salted_join(
        with_hot_key_salt(rows),
        _collect_spans_by_document(passages),
        ["doc_id"],
        ["copy"],
        how="left",
    )
    return rows.select(
        col("row").withField(text_column, cleaned_text).alias("row")
    ).select("row.*")


def _deduplicate_by_id(texts: DataFrame) -> DataFrame:
    if (duplicate_ids := shared_ids(texts).dropna()).isEmpty():
        return texts
    unique_df, duplicates_df = split_by_id(texts.dropna(), "doc_id", duplicate_ids)
    deduplicated_df = duplicates_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    return materialize(unique_df.unionByName(deduplicated_df), "distinct-ids")


def _align_passages(
    chains: DataFrame, bundles: DataFrame, repeats: PassageConfig
) -> DataFrame:
    """Align ``chains``, which must already be materialized, and materialize the resulting passages."""
    align_fn = partial(_align_chains, repeats=repeats)
    return materialize(
        map_batches(_join_word_blocks(chains, bundles), align_fn, PASSAGES_SCHEMA),
        "passages",
    )


def _add_missed_passages(
    passages: DataFrame,
    exact_chains: DataFrame,
    bundles: DataFrame,
    repeats: PassageConfig,
) -> DataFrame:
    """Add passages from ``exact_chains`` that are not yet covered, and passages found in additional sources."""
    bundle_lookup = bundles.select(
        col("bundle").alias("home"), explode("doc_ids").alias("doc_id")
    )
    spans = passages.join(bundle_lookup, "doc_id").select(
        col("home").alias("bundle"), "doc_id", "start", "end"
    )
    with staged(
        map_bundles(
            bundles,
            spans,
            partial(_find_unresolved_regions, repeats=repeats),
            _REGIONS_SCHEMA,
        )
    ) as regions:
        first_source_pairs = regions.filter("size(untried) > 0").select(
            "doc_id", "first_source", "untried"
        )
        pairs = _find_additional_source_anchors(regions.drop("untried"), repeats).union(
            first_source_pairs
        )
        exact_chains = _filter_uncovered(
            exact_chains,
            passages,
            "chains[0][0][0]",
            f"chains[0][0][2] + {repeats.min_words}",
        )
        with staged(exact_chains.unionByName(_build_chains(pairs, repeats))) as chains:
            return passages.unionByName(_align_passages(chains, bundles, repeats))


def _find_additional_source_anchors(
    regions: DataFrame, repeats: PassageConfig
) -> DataFrame:
    """Find anchors between unresolved regions and earlier regions with which they share a passage.

    ``regions`` must already be materialized. Regions that share a seed also share its first source, so they are
    grouped by it. Large groups are split into parts, and each (query part, candidate part) pair forms one tile.
    """
    num_parts = ceil(F.sum(F.length("words") + F.length("seeds")) / _PART_BYTES).alias(
        "parts"
    )
    large_groups = regions.groupBy("first_source").agg(num_parts).filter("parts > 1")
    tiles_expr = "transform(sequence(0, parts - 1), other -> array(part * parts + other, other * parts + part))"
    tiled_df = (
        regions.join(broadcast(large_groups), "first_source", "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("doc_id", "offset"), "parts"))
        .withColumn("tile", explode(array_distinct(flatten(expr(tiles_expr)))))
        .withColumns(
            {
                "asks": expr("is_open AND tile DIV parts = part"),
                "answers": expr("tile % parts = part"),
            }
        )
        .filter("asks OR answers")
    )
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df), "first_source", "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "first_source", "tile", "doc_id", "offset"
    )
    return map_batches(
        sorted_df, partial(_search_tiles, repeats=repeats), _PAIRS_SCHEMA
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], repeats: PassageConfig
) -> Iterator[tuple]:
    """Search every tile in a sorted partition.

    Most tiles have only one or two rows, so the per-group overhead of a grouped map would outweigh the search itself.
    """
    for _, tile_group in groupby(_iter_tile_slices(batches), itemgetter(0)):
        slices = [tile_slice for _, tile_slice in tile_group]
        if sum(map(len, slices)) > 1 and (
            results := [*_search_tile(pa.Table.from_batches(slices), repeats)]
        ):
            yield tuple(map(list, zip(*results)))


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        sources = batch["first_source"].to_numpy()
        tiles = batch["tile"].to_numpy()
        for start, end in pairwise(run_bounds(sources, tiles).tolist()):
            yield (sources[start], tiles[start]), batch[start:end]


def _search_tile(
    tile: pa.Table, repeats: PassageConfig
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield document pairs that share a passage, with their anchors. ``tile`` must be sorted by document and offset."""
    doc_ids, offsets, is_query, is_candidate = (
        tile[name].to_numpy() for name in ("doc_id", "offset", "asks", "answers")
    )
    excerpts = Excerpts(tile["words"].to_pylist(), repeats.threshold)
    get_seeds = cache(lambda idx: unpack(tile["seeds"][idx].as_py()))
    for query_idx in np.flatnonzero(is_query & (doc_ids > doc_ids[0])).tolist():
        candidates = excerpts.sharing_enough(
            query_idx, doc_ids.searchsorted(doc_ids[query_idx])
        )
        if len(candidates := candidates[is_candidate[candidates]]):
            for source_idx, x, y in _find_earliest_sources(
                excerpts, query_idx, candidates, get_seeds, repeats
            ):
                yield doc_ids[query_idx], doc_ids[source_idx], (
                    x + offsets[query_idx]
                ) << 32 | (y + offsets[source_idx])


def _find_earliest_sources(
    excerpts: Excerpts,
    query_idx: int,
    candidates: np.ndarray,
    get_seeds: Callable[[int], np.ndarray],
    repeats: PassageConfig,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each candidate whose passages cover new words of the query, with its anchors, until all seeds are resolved."""
    query_seeds = get_seeds(query_idx)
    words = excerpts.words(query_idx)
    batch_size = 1
    seeds, positions, _ = query_seeds[:, query_seeds[2] > 0]
    max_batch_size = max(
        _WORDS_PER_BATCH // max(excerpts.sizes[candidates].max(), len(words)), 1
    )
    covered = np.zeros(len(words), bool)
    while len(candidates):
        batch_size = min(batch_size * _SOURCE_GROWTH_FACTOR, max_batch_size)
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        seed_endpoints = np.union1d(positions, positions + repeats.seed_words - 1)
        for source_idx in excerpts.possible_sources(
            query_idx, batch, seed_endpoints
        ).tolist():
            source_seeds, first_indices = np.unique(
                get_seeds(source_idx)[0], return_index=True
            )
            lookup_indices = np.minimum(
                source_seeds.searchsorted(seeds), len(source_seeds) - 1
            )
            if not (is_shared := source_seeds[lookup_indices] == seeds).any():
                continue
            x = positions[is_shared]
            y = get_seeds(source_idx)[1][first_indices[lookup_indices[is_shared]]]
            prev_covered = covered.sum()
            for _, chain in _iter_collinear_chains(np.zeros_like(x), x, y, repeats):
                for alignment in align_chain(
                    words,
                    excerpts.words(source_idx),
                    chain,
                    repeats.edit_cost,
                    repeats.threshold,
                ):
                    covered[alignment.x : alignment.x_end] = True
            if covered.sum() > prev_covered:
                yield source_idx, x, y
                if not (
                    is_unresolved := ~(
                        covered[positions] & covered[positions + repeats.seed_words - 1]
                    )
                ).any():
                    return
                seeds = seeds[is_unresolved]
                positions = positions[is_unresolved]


def _build_chains(pairs: DataFrame, repeats: PassageConfig) -> DataFrame:
    """Collect and chain all ``anchors`` of each document pair. A pair has at most a few anchors per word of one text."""
    partitioned_df = pairs.repartition(
        get_shuffle_partitions(pairs), "doc_id", "source_doc_id"
    )
    anchors = sort_array(flatten(collect_list("anchors"))).alias("anchors")
    grouped_df = partitioned_df.groupBy("doc_id", "source_doc_id").agg(anchors)
    return map_batches(
        grouped_df, partial(_chain_anchors, repeats=repeats), _CHAINS_SCHEMA
    )


def _filter_uncovered(
    df: DataFrame, passages: DataFrame, start_expr: str, length_expr: str
) -> DataFrame:
    """Keep rows whose word range, given by two SQL expressions, is not within any single passage of their document."""
    covers_expr = (
        f"span -> span[0] <= {start_expr} AND {start_expr} + {length_expr} <= span[1]"
    )
    joined_df = df.join(_collect_spans_by_document(passages), "doc_id", "left")
    return joined_df.filter(f"exists(spans, {covers_expr}) IS NOT TRUE").drop("spans")


def _collect_spans_by_document(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("spans")
    )


def _build_first_source_chains(
    batches: Iterator[pa.RecordBatch], repeats: PassageConfig
) -> Iterator[tuple]:
    """Yield chains of short seeds, and ``exact`` chains of one match each so that no match truncates the next."""
    for bundle in Bundle.each(batches):
        short_anchors, short_pairs = _group_anchors_by_pair(
            bundle, bundle.anchors.shape > 0
        )
        is_chainable = _meets_min_span(short_anchors, short_pairs, repeats)
        exact_anchors, exact_pairs = _group_anchors_by_pair(
            bundle, bundle.anchors.shape == 0
        )
        strategies = (
            short_anchors.take(is_chainable),
            short_pairs[is_chainable],
            _group_chains_by_blocks,
        ), (exact_anchors, exact_pairs, _iter_covering_chains)
        for anchors, pairs, chain_fn in strategies:
            doc_ids, positions = bundle.places(anchors.word)
            if results := [
                *chain_fn(pairs, positions, anchors.source_position, repeats)
            ]:
                rows, blocks, chains = map(list, zip(*results))
                yield doc_ids[rows], anchors.source_doc_id[rows], blocks, chains, [
                    anchors is exact_anchors
                ] * len(rows)


def _group_anchors_by_pair(
    bundle: Bundle, mask: np.ndarray
) -> tuple[Anchors, np.ndarray]:
    """Return the anchors selected by ``mask``, sorted by source and word, and the document pair index of each."""
    rows = np.flatnonzero(mask)
    for sort_key in (bundle.anchors.word, bundle.anchors.source_doc_id):
        rows = rows[stable_order(sort_key[rows])]
    anchors = bundle.anchors.take(rows)
    group_sizes = np.diff(
        run_bounds(anchors.source_doc_id, bundle.owners[anchors.word])
    )
    return anchors, np.repeat(np.arange(len(group_sizes)), group_sizes)


def _meets_min_span(
    anchors: Anchors, pairs: np.ndarray, repeats: PassageConfig
) -> np.ndarray:
    """Return a mask of anchors that, together with nearby anchors of the same pair, span at least ``least_span`` words."""
    bounds = run_bounds(
        pairs, np.cumsum(np.diff(anchors.word, prepend=0) > 2 * repeats.reach)
    )
    span_lengths = (
        anchors.word[bounds[1:] - 1] - anchors.word[bounds[:-1]] + repeats.seed_words
    )
    return np.repeat(span_lengths >= repeats.least_span, np.diff(bounds))


def _find_unresolved_regions(
    row: pa.Table, passages: pa.Table, repeats: PassageConfig
) -> tuple:
    """Return a bundle's seed-dense regions that no single passage explains, one row per region and first source.

    Each region is padded by ``reach`` words on both sides. ``seeds`` holds its seeds, their positions and whether each
    is unresolved, meaning not covered by passages or exact duplicates. ``untried`` holds the unresolved anchors that
    were too sparse to chain.
    """
    bundle = Bundle(row)
    anchors, pairs = _group_anchors_by_pair(bundle, bundle.anchors.shape > 0)
    covered = np.zeros(len(bundle.owners), bool)
    for shape, steps in enumerate(repeats.shapes.steps):
        covered[anchors.word[anchors.shape == shape, None] + steps] = True
    doc_offsets = bundle.bounds[
        bundle.doc_ids.searchsorted(passages["doc_id"].to_numpy())
    ]
    starts, ends = (
        doc_offsets + passages[name].to_numpy() for name in ("start", "end")
    )
    in_region = _compute_unresolved_word_mask(bundle, covered, starts, ends, repeats)

    is_chained = _meets_min_span(anchors, pairs, repeats)[in_region[anchors.word]]
    shape, words, first_sources, source_positions = anchors.take(
        in_region[anchors.word]
    )
    exact_starts = bundle.anchors.word[bundle.anchors.shape == 0]
    resolved = _spans_to_mask(starts, ends, len(covered)) | _spans_to_mask(
        exact_starts, exact_starts + repeats.min_words, len(covered)
    )
    is_unresolved = ~(resolved[words] & resolved[words + repeats.seed_words - 1])
    seeds = np.choose(
        shape, [hashes[words] for hashes in repeats.shapes.hashes(bundle.hashes)]
    ).view(np.int64)
    encoded_anchors = bundle.places(words)[1] << 32 | source_positions
    is_untried = is_unresolved & ~is_chained

    bounds = run_bounds(
        first_sources,
        bundle.owners[words],
        np.cumsum(np.diff(words, prepend=0) > 2 * repeats.reach),
    )
    doc_indices = bundle.owners[words[bounds[:-1]]]
    runs = [slice(*run) for run in pairwise(bounds.tolist())]
    region_starts = np.maximum(
        words[bounds[:-1]] - repeats.reach, bundle.bounds[doc_indices]
    )
    region_ends = np.minimum(
        words[bounds[1:] - 1] + repeats.seed_words + repeats.reach + 1,
        bundle.bounds[doc_indices + 1],
    )
    return (
        first_sources[bounds[:-1]],
        *bundle.places(region_starts),
        [
            bundle.hashes[start:end].astype(np.uint32).tobytes()
            for start, end in zip(region_starts, region_ends)
        ],
        [
            pack(seeds[run], words[run] - start, is_unresolved[run])
            for run, start in zip(runs, region_starts)
        ],
        [bool(is_unresolved[run].any()) for run in runs],
        [encoded_anchors[run][is_untried[run]] for run in runs],
    )


def _compute_unresolved_word_mask(
    bundle: Bundle,
    covered: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    repeats: PassageConfig,
) -> np.ndarray:
    """Return a mask of words in any window that is dense in ``covered`` words and not explained by a passage.

    A passage explains a window if fewer than ``least_span`` of the window's covered words fall outside it.
    """
    prefix_sums = lengths_to_offsets(covered)
    doc_ends = bundle.bounds[1:][bundle.owners]
    window_ends = np.minimum(np.arange(len(covered)) + repeats.min_words, doc_ends)
    counts = prefix_sums[window_ends] - prefix_sums[:-1]
    is_dense = counts >= repeats.crowd

    first_windows = np.maximum(
        starts - repeats.min_words + 1, bundle.bounds[bundle.owners[starts]]
    )
    windows, (start, end) = concat_ranges(
        first_windows, ends - first_windows
    ), np.repeat([starts, ends], ends - first_windows, axis=1)
    overlap_counts = (
        prefix_sums[np.minimum(window_ends[windows], end)]
        - prefix_sums[np.maximum(windows, start)]
    )
    is_dense[windows[counts[windows] - overlap_counts < repeats.least_span]] = False

    dense_starts = np.flatnonzero(is_dense)
    return _spans_to_mask(dense_starts, window_ends[dense_starts], len(covered))


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true for words inside any span."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) & 1 == 1, lengths)


def _chain_anchors(
    batches: Iterator[pa.RecordBatch], repeats: PassageConfig
) -> Iterator[tuple]:
    for batch in batches:
        anchors = batch["anchors"].flatten().to_numpy()
        pairs = batch["anchors"].value_parent_indices().to_numpy()
        if results := [
            *_group_chains_by_blocks(
                pairs, anchors >> 32, anchors & 0xFFFFFFFF, repeats
            )
        ]:
            rows, blocks, chains = map(list, zip(*results))
            yield batch["doc_id"].take(pairs[rows]), batch["source_doc_id"].take(
                pairs[rows]
            ), blocks, chains


def _group_chains_by_blocks(
    pairs: np.ndarray, x: np.ndarray, y: np.ndarray, repeats: PassageConfig
) -> Iterator[tuple]:
    """Group chains by document pair and block ranges, yielding (pair's first anchor index, block ranges, chains)."""
    chains_by_blocks = defaultdict(list)
    for row, chain in _iter_collinear_chains(pairs, x, y, repeats):
        chains_by_blocks[row, _get_block_ranges(chain, repeats)].append(chain)
    return ((row, blocks, chains) for (row, blocks), chains in chains_by_blocks.items())


def _get_block_ranges(
    chain: list[Match], repeats: PassageConfig
) -> tuple[int, int, int, int]:
    """Return the first and last block, in each document, of a chain padded by ``reach`` words on both sides."""
    first = chain[0]
    last = chain[-1]
    left_margin = repeats.reach
    right_margin = last.reach + repeats.seed_words + left_margin
    return (
        max(first.x - left_margin, 0) // _BLOCK_WORDS,
        (last.x + right_margin) // _BLOCK_WORDS,
        max(first.y - left_margin, 0) // _BLOCK_WORDS,
        (last.y + right_margin) // _BLOCK_WORDS,
    )


def _iter_collinear_chains(
    pairs: np.ndarray, x: np.ndarray, y: np.ndarray, repeats: PassageConfig
) -> Iterator[tuple]:
    """Yield (pair's first anchor index, chain) for each chain.

    Consecutive seeds in a tandem repeat share the same ``y``, so they are moved onto the first seed's diagonal.
    """
    rows = run_bounds(pairs, x)[:-1]
    pairs, x, y = pairs[rows], x[rows], y[rows]
    tandem_bounds = run_bounds(pairs, y, np.cumsum(np.diff(x, prepend=0) > 1))
    y = y + x - np.repeat(x[tandem_bounds[:-1]], np.diff(tandem_bounds))
    for row, matches in _iter_matches_by_pair(pairs, x, y, repeats.seed_words):
        for chain in best_chains(
            matches, repeats.seed_words, repeats.gap_cost, _BLOCK_WORDS
        ):
            yield rows[row], chain


def _iter_covering_chains(
    pairs: np.ndarray, x: np.ndarray, y: np.ndarray, repeats: PassageConfig
) -> Iterator[tuple]:
    for row, matches in _iter_matches_by_pair(pairs, x, y, repeats.min_words):
        for match in covering_matches(matches, repeats.min_words):
            yield row, _get_block_ranges([match], repeats), [[match]]


def _iter_matches_by_pair(
    pairs: np.ndarray, x: np.ndarray, y: np.ndarray, max_gap: int
) -> Iterator[tuple]:
    """Yield each pair's first anchor index and its matches: runs of anchors on one diagonal, at most ``max_gap`` apart."""
    bounds = run_bounds(pairs, y - x, np.cumsum(np.diff(x, prepend=0) > max_gap))
    first, last = bounds[:-1], bounds[1:] - 1
    matches = list(
        map(Match, x[first].tolist(), y[first].tolist(), (x[last] - x[first]).tolist())
    )
    return (
        (first[start], matches[start:end])
        for start, end in pairwise(run_bounds(pairs[first]).tolist())
    )


def _join_word_blocks(chains: DataFrame, bundles: DataFrame) -> DataFrame:
    """Join each row of ``chains`` to the words of its document and source blocks."""

    def build_block_keys(id_column: str, side: int) -> Column:
        block_ids = sequence(col("blocks")[2 * side], col("blocks")[2 * side + 1])
        return transform(
            block_ids,
            lambda block_id: struct(
                col(id_column).alias("owner"), block_id.alias("block")
            ),
        )

    block_requests = chains.select(
        "*",
        posexplode(
            concat(build_block_keys("doc_id", 0), build_block_keys("source_doc_id", 1))
        ),
    )
    block_requests = block_requests.selectExpr(
        "doc_id",
        "source_doc_id",
        "chains[0][0] AS chain",
        "IF(pos = 0, chains, NULL) AS chains",
        "col.*",
    )
    blocks = map_batches(
        bundles.drop("anchors"),
        _split_into_word_blocks,
        "owner long, block long, words binary",
    )
    keyed_dfs = (
        df.withColumn("key", xxhash64("owner", "block"))
        for df in (blocks, block_requests)
    )
    blocks = bloom_prefilter(*keyed_dfs, "key").drop("key")

    def collect_blocks(id_column: str) -> Column:
        return sort_array(
            collect_set(when(col("owner") == col(id_column), struct("block", "words")))
        )

    # Repartition explicitly: duplicate text compresses so well that size-based partitions get far too many alignments.
    return (
        salted_join(
            block_requests, blocks, ["owner", "block"], spread_by=["doc_id", "chain"]
        )
        .repartition(get_shuffle_partitions(chains), "doc_id", "source_doc_id", "chain")
        .groupBy("doc_id", "source_doc_id", "chain")
        .agg(
            F.max("chains").alias("chains"),
            collect_blocks("doc_id").alias("blocks"),
            collect_blocks("source_doc_id").alias("source_blocks"),
        )
    )


def _split_into_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for bundle in Bundle.each(batches):
        block_counts = -(-np.diff(bundle.bounds) // _BLOCK_WORDS)
        doc_indices = np.repeat(np.arange(len(block_counts)), block_counts)
        block_ids = concat_ranges(np.zeros_like(block_counts), block_counts)
        bounds = np.append(
            bundle.bounds[doc_indices] + block_ids * _BLOCK_WORDS, bundle.bounds[-1]
        )
        yield bundle.doc_ids[doc_indices], block_ids, to_binary_array(
            bundle.hashes.astype(np.uint16), bounds
        )


def _align_chains(
    batches: Iterator[pa.RecordBatch], repeats: PassageConfig
) -> Iterator[tuple]:
    edit_cost = repeats.edit_cost
    threshold = repeats.threshold
    for batch in batches:
        chains = batch["chains"].flatten()
        matches = chains.flatten(recursive=True).to_numpy().reshape(-1, 3).tolist()
        chains_by_row = _unflatten(_unflatten(matches, chains), batch["chains"])
        doc_excerpts = _iter_excerpts(batch["doc_id"], batch["blocks"])
        source_excerpts = _iter_excerpts(batch["source_doc_id"], batch["source_blocks"])
        passages = []
        for row_chains, (doc_id, x0, words), (source_doc_id, y0, source_words) in zip(
            chains_by_row, doc_excerpts, source_excerpts
        ):
            alignments = []
            for absolute_chain in row_chains:
                chain = [Match(x - x0, y - y0, reach) for x, y, reach in absolute_chain]
                alignments += align_chain(
                    words, source_words, chain, edit_cost, threshold
                )
            passages += [
                (doc_id, x + x0, x_end + x0, source_doc_id, y + y0, y_end + y0, edits)
                for x, x_end, y, y_end, edits in _drop_nested_alignments(alignments)
            ]
        if passages:
            yield tuple(zip(*passages))


def _unflatten(values: list, list_array: pa.Array) -> list[list]:
    """Split ``values`` into sublists with the same lengths as the lists in ``list_array``."""
    return [
        values[start:end]
        for start, end in pairwise(
            lengths_to_offsets(list_array.value_lengths()).tolist()
        )
    ]


def _drop_nested_alignments(alignments: list[Alignment]) -> Iterator[Alignment]:
    """Drop alignments contained in another. For identical word ranges, keep the earliest in the source."""
    max_end = 0
    for alignment in sorted(alignments, key=lambda a: (a.x, -a.x_end, a)):
        if alignment.x_end > max_end:
            yield alignment
            max_end = alignment.x_end


def _iter_excerpts(
    doc_ids: pa.Array, blocks: pa.Array
) -> Iterator[tuple[int, int, memoryview]]:
    """Yield (document id, first word position, words) per row. Words are a memoryview for zero-copy slicing."""
    block_ids, block_words = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in blocks.flatten().flatten()
    )
    for doc_id, (start, end) in zip(
        doc_ids.to_numpy().tolist(),
        pairwise(lengths_to_offsets(blocks.value_lengths()).tolist()),
    ):
        yield doc_id, block_ids[start] * _BLOCK_WORDS, memoryview(
            b"".join(block_words[start:end])
        ).cast("H")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = texts.to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans and results[row]:
            words = split_words(texts[row : row + 1])
            text_bytes = np.frombuffer(words.data, np.uint8)[:-1]
            offsets = np.append(words.starts, len(text_bytes))
            keep_mask = np.ones(len(text_bytes), bool)
            for start, end in offsets.take(row_spans, mode="clip"):
                keep_mask[start:end] = False
            results[row] = text_bytes[keep_mask].tobytes().decode()
    return pa.array(results, pa.string())
