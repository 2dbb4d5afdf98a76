"""Join-based MinHash containment search, for benchmarks that are too large to broadcast.

An item and a text window match under a hash function if and only if the same shingle is the minimum of both. Each side
therefore emits its MinHash shingles with a bitmask of the hash functions under which each is the minimum, and the bits
set on both sides count as votes. Texts emit only the shingles that pass a Bloom filter built from the item sketches.
Regardless of benchmark size, the corpus is sketched once and scanned once more to verify the texts with candidates.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    md5,
    row_number,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tickerloom.llm.containment import (
    ContainmentConfig,
    MinHashSketches,
    compute_window_min_masks,
    build_shingles,
    tokenize_terms,
)
from tickerloom.llm.hot_keys import MAX_HOT_KEYS, salted_join
from tickerloom.llm.prefilter import bloom_prefilter
from tickerloom.llm.tasks import map_batches, iter_text_slices
from tickerloom.llm.words import lengths_to_offsets
from tickerloom.runtime import materialize, staged

# Maximum Bloom filter size in 64-bit cells. Exceeding the filter's capacity only raises the false positive rate.
MAX_FILTER_CELLS = 1 << 22
# A shingle found in more items than this is a stock phrase (boilerplate), such as an instruction before every question.
STOCK_PHRASE_ITEMS = 100
_SHINGLES_PER_CELL = 2
_BLOOM_SHIFTS = (0, 6, 12, 18)
_ITEM_SCHEMA = "item binary, item_id long, length int, window int, needed int, shingles array<long>, functions array<long>"
_PROBE_SCHEMA = "digest binary, window int, shingle long, offered long"


def text_digest(text: Column | str) -> Column:
    """Return the binary MD5 digest of a text, used as a deduplication key so identical texts are searched as one."""
    return unhex(md5(text))


def find_leaks_by_digest(
    texts: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Return ``digest``, ``item_id``, ``shared_shingles`` and ``item_shingles`` for each leak of the distinct items.

    The result is materialized.
    """
    texts = texts.select(text_digest("text").alias("digest"), "text")
    keyed_items = items.withColumn(
        "item", text_digest(to_json(struct("item_id", "text")))
    )
    with ExitStack() as stack:
        items = stack.enter_context(
            staged(
                map_batches(
                    keyed_items,
                    partial(_sketch_items, containment=containment),
                    _ITEM_SCHEMA,
                )
            )
        )
        sketches = stack.enter_context(
            staged(_select_discriminative_shingles(items, containment))
        )
        lengths = _collect_distinct_values(items, "length")
        windows = _collect_distinct_values(sketches, "window")
        bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(sketches))
        stack.callback(bloom.destroy)
        probes = map_batches(
            texts,
            partial(_emit_probes, bloom=bloom, lengths=lengths, windows=windows),
            _PROBE_SCHEMA,
        )
        merged_probes = probes.groupBy("digest", "window", "shingle").agg(
            bit_or("offered").alias("offered")
        )
        pairs = stack.enter_context(
            staged(_candidates(stack.enter_context(staged(merged_probes)), sketches))
        )
        return materialize(
            _verify_candidates(pairs, texts, items, lengths, containment), "leaks"
        )


def _select_discriminative_shingles(
    items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Return each item's MinHash shingles with their hash function bitmask (``least``) and vote threshold (``needed``).

    A stock phrase would pair every text that contains it with every item that contains it. Items with a stock phrase
    therefore use prefix filtering instead: they emit their rarest shingles, one more than a leak may be missing, and a
    match on any of them yields a candidate.
    """
    explode_expr = "inline(arrays_zip(shingles, functions)) AS (shingle, least)"
    shingles = items.selectExpr(
        "item", "window", "needed", "size(shingles) AS size", explode_expr
    )
    stock_phrases = (
        shingles.groupBy("shingle").count().filter(col("count") > STOCK_PHRASE_ITEMS)
    )
    stock_phrases = stock_phrases.orderBy(desc("count"), "shingle").limit(MAX_HOT_KEYS)
    item_window = Window.partitionBy("item")
    max_missing = col("size") - ceil(col("size") * containment.threshold - 1e-9)
    is_rare = (
        row_number().over(item_window.orderBy("count", "shingle")) <= max_missing + 1
    )
    return (
        shingles.join(broadcast(stock_phrases), "shingle", "left")
        .withColumns(
            {"has_stock": count("count").over(item_window) > 0, "is_rare": is_rare}
        )
        .filter("IF(has_stock, is_rare, least != 0)")
        .withColumns(
            {
                name: expr(f"IF(has_stock, 1, {name})")
                for name in ("window", "needed", "least")
            }
        )
        .select("item", "shingle", "window", "needed", "least")
    )


def _collect_distinct_values(rows: DataFrame, column: str) -> list[int]:
    return rows.select(sort_array(collect_set(column))).first()[0]


def _build_bloom_filter(sketches: DataFrame) -> np.ndarray:
    cells = np.zeros(
        min(sketches.count() // _SHINGLES_PER_CELL + 1, MAX_FILTER_CELLS), np.int64
    )
    bitmask = expr(
        " | ".join(f"(1L << int((shingle >> {shift}) & 63))" for shift in _BLOOM_SHIFTS)
    )
    nonzero_cells = (
        sketches.groupBy(expr(f"pmod(shingle >> 24, {len(cells)})"))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells[nonzero_cells.column(0).to_numpy()] = nonzero_cells.column(1).to_numpy()
    return cells


def _bloom_might_contain(shingles: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bitmasks = np.bitwise_or.reduce(
        [1 << ((shingles >> shift) & 63) for shift in _BLOOM_SHIFTS]
    )
    return cells[(shingles >> 24) % len(cells)] & bitmasks == bitmasks


def _candidates(offers: DataFrame, sketches: DataFrame) -> DataFrame:
    matches = salted_join(offers, sketches, ["window", "shingle"], ["digest"])
    votes = matches.groupBy("digest", "item", "needed").agg(
        expr("sum(bit_count(offered & least)) AS votes")
    )
    return votes.filter("votes >= needed").select("digest", "item")


def _verify_candidates(
    pairs: DataFrame,
    texts: DataFrame,
    items: DataFrame,
    lengths: Sequence[int],
    containment: ContainmentConfig,
) -> DataFrame:
    candidate_texts = bloom_prefilter(texts, pairs, "digest").distinct()
    text_shingles = map_batches(
        candidate_texts,
        partial(_explode_shingles, lengths=lengths),
        "digest binary, shingle long",
    )
    items_with_size = items.selectExpr(
        "item", "item_id", "shingles", "bigint(size(shingles)) AS item_shingles"
    )
    pair_shingles = salted_join(
        pairs, items_with_size, ["item"], ["digest"]
    ).withColumn("shingle", explode("shingles"))
    return (
        pair_shingles.join(text_shingles, ["digest", "shingle"], "left_semi")
        .groupBy("digest", "item", "item_id", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") / col("item_shingles") >= containment.threshold)
        .select("digest", "item_id", "shared_shingles", "item_shingles")
    )


def _sketch_items(
    batches: Iterator[pa.RecordBatch], containment: ContainmentConfig
) -> Iterator[tuple]:
    for rows in iter_text_slices(batches):
        sketches = MinHashSketches(rows["text"], containment)
        usable, bounds = sketches.usable, lengths_to_offsets(
            sketches.sizes[sketches.usable]
        )
        shingle_arrays = sketches.shingles, sketches.least_under()
        list_columns = [
            pa.ListArray.from_arrays(bounds, values.view(np.int64))
            for values in shingle_arrays
        ]
        scalar_columns = (
            sketches.own_lengths[usable],
            sketches.windows,
            sketches.votes_needed[usable],
        )
        yield rows["item"].take(usable), rows["item_id"].take(
            usable
        ), *scalar_columns, *list_columns


def _emit_probes(
    batches: Iterator[pa.RecordBatch],
    bloom: Broadcast,
    lengths: Sequence[int],
    windows: Sequence[int],
) -> Iterator[tuple]:
    for digests, shingles, bounds in _shingle_batches(batches, lengths):
        positions = np.flatnonzero(_bloom_might_contain(shingles, bloom.value))
        for window, masks in zip(
            windows,
            compute_window_min_masks(shingles, bounds, positions, windows).view(
                np.int64
            ),
        ):
            min_positions = positions[masks != 0]
            text_indices = bounds.searchsorted(min_positions, side="right") - 1
            yield digests.take(text_indices), np.full(
                len(min_positions), window
            ), shingles[min_positions], masks[masks != 0]


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[tuple]:
    for digests, shingles, bounds in _shingle_batches(batches, lengths):
        yield digests.take(
            np.repeat(np.arange(len(digests)), np.diff(bounds))
        ), shingles


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[tuple]:
    """Yield the digests, signed shingle hashes and per-text bounds for each slice of texts.

    Yields nothing if ``lengths`` is empty, which happens when no item contains a word.
    """
    for rows in iter_text_slices(batches):
        if lengths:
            shingles, bounds = build_shingles(tokenize_terms(rows["text"]), lengths)
            yield rows["digest"], shingles.view(np.int64), bounds
