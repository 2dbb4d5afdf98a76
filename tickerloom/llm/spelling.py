"""Spelling variant grouping: link each word to a much more frequent word at edit distance 1, then resolve the roots.

Two distinct words are at edit distance 1 if and only if their common prefix and common suffix lengths add up to at
least the longer length minus one. The check is vectorized over code point matrices, for all words in a pair of blocks.

Blocking limits the comparison to blocks that can contain matches. An edit falls in one zone (a range of positions) of
the longer word and leaves the rest unchanged, so the text outside each zone serves as the blocking key. The zones of
oversized groups are subdivided recursively.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.tasks import map_batches, get_shuffle_partitions, apply_text_udf
from tickerloom.llm.words import lengths_to_offsets, concat_ranges, run_bounds
from tickerloom.operators.frames import union_all
from tickerloom.runtime import materialize

LETTERS = "A-Za-zÀ-ÿ"
BLOCK_WORDS = 256

_NUM_ZONES = 4
_BLOCKING_KEY = ["length", "low", "high", "surroundings"]
_PADDING = np.uint32(0xFFFFFFFF)
_MAX_CELLS_PER_BATCH = 1 << 22


def extract_letter_runs(text: Column | str, letters: str = LETTERS) -> Column:
    """Lowercase A-Z and extract the maximal runs of ``letters``, a regex character class."""
    return regexp_extract_all(
        apply_text_udf(pc.ascii_lower, "string", text), lit(f"[{letters}]+"), 0
    )


def find_spelling_variants(
    documents: DataFrame, text_column: str = "text", **options: int
) -> DataFrame:
    """Tokenize full texts with ``extract_letter_runs`` and run ``group_variants`` with ``options``. Skips nulls."""
    return group_variants(
        documents.select(explode_outer(extract_letter_runs(text_column)).alias("word")),
        **options,
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    word_column: str = "word",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Group spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    Returns ``word, form, root, n, n_near, form_n``. ``n_near`` counts the word's neighbours: words that differ by one
    inserted, deleted or substituted code point. The most frequent neighbour (ties broken by code point order) is the
    word's ``form`` if its count is at least ``dominance`` times the word's count ``n``; otherwise ``form`` and
    ``form_n`` are null. ``root`` is the last word in the chain of forms. ``block_words`` limits how many words a task
    compares at once and does not affect the result.

    Each input row is one occurrence, so duplicate rows add to the count. Null and empty words are dropped, and long
    words are not truncated. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    if dominance < 2:
        raise ValueError(
            "a form must be at least twice as frequent, or following forms need not end"
        )
    words = occurrences.select(col(word_column).cast("string").alias("word"))
    word_counts = (
        words.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count), "vocabulary")

    tiles = _build_tiles(_build_candidate_groups(vocabulary, block_words), block_words)
    neighbour_stats = (
        map_batches(
            tiles, _compare_tiles, "word string, n_near long, rarity long, best string"
        )
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(struct("rarity", "best")).alias("nearest"),
        )
    )
    has_dominant_form = -col("nearest.rarity") >= dominance * col("n")
    word_forms = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        when(has_dominant_form, col("nearest.best")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(has_dominant_form, -col("nearest.rarity")).alias("form_n"),
    )
    word_forms = materialize(word_forms, "word-forms")
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_candidate_groups(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return one row per word and candidate group in which it may have a neighbour, with the group size as ``count``.

    The words in a group have ``length`` or ``length - 1`` code points and are identical outside ``[low, high)``.
    """
    lengths = explode(array(F.length("word"), F.length("word") + 1)).alias("length")
    repartitioned = vocabulary.repartition(get_shuffle_partitions(vocabulary), "word")
    word_zones = repartitioned.select("word", "n", lengths).withColumns(
        {"low": lit(0), "high": col("length")}
    )
    needs_split = expr(f"count > {block_words} AND high - low > 1")
    final_groups = []
    while True:
        word_zones = _subdivide_zones(word_zones)
        sizes = word_zones.groupBy(*_BLOCKING_KEY).agg(
            count("*").alias("count"), F.max(F.length("word")).alias("longest")
        )
        sizes = materialize(
            sizes.filter("count > 1 AND longest = length").drop("longest"), "zone-sizes"
        )
        word_zones = materialize(
            salted_join(
                word_zones, sizes, _BLOCKING_KEY, spread_by=["word"], sizes=sizes
            ),
            "zone-words",
        )
        final_groups.append(word_zones.filter(~needs_split))
        if sizes.filter(needs_split).isEmpty():
            return union_all(final_groups)
        word_zones = word_zones.filter(needs_split)


def _subdivide_zones(word_zones: DataFrame) -> DataFrame:
    boundaries = [
        f"int(low + bigint(high - low) * {step} DIV {_NUM_ZONES})"
        for step in range(_NUM_ZONES + 1)
    ]
    zone_structs = ", ".join(
        f"struct({low} AS low, {high} AS high)" for low, high in pairwise(boundaries)
    )
    subzones = word_zones.selectExpr(
        "word", "n", "length", f"inline(array({zone_structs}))"
    ).filter("low < high")
    return subzones.withColumn(
        "surroundings", expr("xxhash64(left(word, low), right(word, length - high))")
    )


def _build_tiles(groups: DataFrame, block_words: int) -> DataFrame:
    """Return one row (tile) per group and pair of its blocks, with ``members`` sorted by descending frequency."""
    num_blocks = ceil(col("count") / block_words)
    replicated = groups.select(
        "*", explode(sequence(lit(0), num_blocks - 1)).alias("partner")
    )
    replicated = replicated.withColumn("block", pmod(xxhash64("word"), num_blocks))
    tile_key = [*_BLOCKING_KEY, "first_block", "last_block"]
    return (
        replicated.withColumns(
            {
                "first_block": least("block", "partner"),
                "last_block": greatest("block", "partner"),
            }
        )
        .repartition(get_shuffle_partitions(groups), *tile_key)
        .groupBy(*tile_key)
        .agg(
            sort_array(collect_list(expr("struct(-n AS rarity, word, block)"))).alias(
                "members"
            )
        )
        .selectExpr(
            "length",
            "low",
            "high",
            "int(first_block <> last_block) AS has_two_blocks",
            "members",
        )
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the neighbour count and most frequent neighbour of each word that has a neighbour in its tile.

    Pairs are aggregated within the task and never shuffled. Each pair is counted exactly once, in the zone that
    contains its first differing position.
    """
    for tiles in filter(len, batches):
        lengths, lows, highs, has_two_blocks = (
            column.to_numpy() for column in tiles.columns[:4]
        )
        sizes = pc.list_value_length(tiles["members"]).to_numpy()
        rarities, words, blocks = tiles["members"].flatten().flatten()
        offsets = lengths_to_offsets(sizes)
        blocks = blocks.to_numpy()
        neighbour_counts, best_indices = np.zeros((2, len(words)), np.int64)

        for bucket in _group_tiles_by_shape(lengths, sizes):
            members = concat_ranges(offsets[bucket], sizes[bucket])
            member_tiles = np.repeat(bucket, sizes[bucket])
            length = lengths[bucket[0]]
            width = sizes[bucket].max()
            forward, backward = _to_code_point_matrices(words.take(members), length)
            tile_starts = np.arange(len(members)) - (members - offsets[member_tiles])
            batch_size = max(_MAX_CELLS_PER_BATCH // (int(width) * int(length)), 1)
            for batch_start in range(0, len(members), batch_size):
                rows = np.arange(
                    batch_start, min(batch_start + batch_size, len(members))
                )[:, None]
                tile = member_tiles[rows]
                columns = np.arange(width)
                candidates = np.where(
                    columns < sizes[tile], tile_starts[rows] + columns, rows
                )
                prefix_len = (forward[rows] != forward[candidates]).argmax(axis=2)
                suffix_len = (backward[rows] != backward[candidates]).argmax(axis=2)
                is_neighbour = (
                    (prefix_len + suffix_len >= length - 1)
                    & (lows[tile] <= prefix_len)
                    & (prefix_len < highs[tile])
                )
                is_neighbour &= (candidates != rows) & (
                    (forward[rows, -1] != _PADDING)
                    | (forward[candidates, -1] != _PADDING)
                )
                is_neighbour &= (
                    blocks[members[rows]] != blocks[members[candidates]]
                ) == has_two_blocks[tile]
                neighbour_counts[members[rows]] = is_neighbour.sum(
                    axis=1, keepdims=True
                )
                best_indices[members[rows]] = offsets[tile] + is_neighbour.argmax(
                    axis=1, keepdims=True
                )
        matched = np.flatnonzero(neighbour_counts)
        yield words.take(matched), neighbour_counts[matched], rarities.take(
            best_indices[matched]
        ), words.take(best_indices[matched])


def _group_tiles_by_shape(lengths: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Bucket tile indices by word length and approximate size, so the tiles in a bucket can share matrices."""
    size_exponents = np.frexp(sizes - 1)[1]
    order = np.lexsort([size_exponents, lengths])
    return np.split(order, run_bounds(lengths[order], size_exponents[order])[1:-1])


def _to_code_point_matrices(
    words: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices with one row per word, both right-padded to ``length``."""
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    word_lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(word_lengths)[:, None]
    columns = np.arange(length)
    in_bounds = columns < word_lengths[:, None]
    forward = offsets[:-1] + columns
    backward = offsets[1:] - 1 - columns
    return tuple(
        np.where(in_bounds, code_points.take(indices, mode="clip"), _PADDING)
        for indices in (forward, backward)
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts at least double at each link in a chain, so six jumps are enough to reach any root.
    """
    ancestors = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_ancestors = ancestors.selectExpr("word AS root", "root AS beyond")
        joined = materialize(
            salted_join(
                ancestors, next_ancestors, ["root"], spread_by=["word"], how="left"
            ),
            "word-roots",
        )
        ancestors = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return ancestors
