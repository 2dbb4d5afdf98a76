"""Phrase (n-gram) counting with the stripes pattern: each prefix maps to the counts of the words that follow it.

Each task builds partial stripes from its texts, and stripes with the same prefix are then summed element-wise. A merged
stripe holds the prefix's frequent extensions, its total count, and the count of its most frequent extension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc, explode

from tickerloom.llm.tasks import to_binary_array, map_batches, get_shuffle_partitions
from tickerloom.llm.words import (
    hash_spans,
    concat_utf8,
    mix64,
    factorize,
    dictionary_encode_words,
    lengths_to_offsets,
    run_bounds,
    split_on_separators,
)
from tickerloom.runtime import materialize, staged

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
# Maximum number of 64-bit cells in the Bloom filter of frequent prefixes, which caps its broadcast at 32 MB.
MAX_FILTER_CELLS = 1 << 22
# The stripe of a prefix with more occurrences than this is sharded by the hash of the next word to limit skew.
OCCURRENCES_PER_SHARD = 500_000
# Only the N most frequent prefixes can be sharded; any other prefix accounts for at most 1/N of all occurrences.
MAX_SHARDED_PREFIXES = 1_000_000

_SEPARATORS = PHRASE_DELIMITERS + " \t"
_IS_PHRASE_DELIMITER = bytes(chr(byte) in PHRASE_DELIMITERS for byte in range(256))
_CHUNK_BYTES = 8 << 20
_PREFIXES_PER_CELL = 4
_UNSHARDED = -1
_STRIPE_KEY = ["lang", "prefix", "shard"]
_STRIPE_SCHEMA = "lang string, prefix string, shard int, next map<string, long>"
# Most partial stripes hold only a few words, so those in the same hash bucket are packed into one row for the shuffle.
# Each stripe has one line in ``prefixes``, one line in ``words``, and two 32-bit ``numbers``: its index into
# ``languages`` and its shard. Each word has one entry in ``counts``.
_PACKED_STRIPES_SCHEMA = "bucket long, languages array<string>, prefixes string, numbers binary, words string, counts binary"
# Corpus words per hash bucket. This bounds the aggregation state that a task holds in memory.
WORDS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class _PrefixFilter:
    """Hash-based membership filter and shard counts for the frequent phrases of a given ``length``.

    ``cells`` is a blocked Bloom filter, so it allows a few false positives but no false negatives. ``hot`` holds the
    sorted hashes of the hot prefixes and ``shards`` their shard counts. All other prefixes use ``usual_shards``.
    """

    length: int
    cells: np.ndarray
    hot: np.ndarray
    shards: np.ndarray
    usual_shards: int = 1

    def admit(self, hashes: np.ndarray) -> np.ndarray:
        masks = _bloom_bit_masks(hashes)
        return self.cells[_bloom_cell_indices(hashes, len(self.cells))] & masks == masks

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hot):
            return np.full(len(hashes), self.usual_shards)
        indices = np.searchsorted(self.hot, hashes.view(np.int64)).clip(
            max=len(self.hot) - 1
        )
        return np.where(
            self.hot[indices] == hashes.view(np.int64),
            self.shards[indices],
            self.usual_shards,
        )


class _TokenizedChunk:
    """The dictionary-encoded words of a batch with ``lang`` and ``text`` columns.

    ``room`` is the number of words from each word, inclusive, to the end of its segment. A segment ends at a phrase
    delimiter or at the end of the text.
    """

    def __init__(self, rows: pa.RecordBatch):
        words = split_on_separators(pc.ascii_lower(rows["text"]), _SEPARATORS)
        self.numbers, self.vocabulary = dictionary_encode_words(words, _SEPARATORS)
        self.word_hashes = _hash_texts(self.vocabulary)
        languages = rows["lang"].dictionary_encode()
        self.languages = languages.dictionary
        self.language_numbers = languages.indices.to_numpy()[words.owners]

        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.data.translate(_IS_PHRASE_DELIMITER), bool)
        )
        is_segment_start = np.zeros(len(self.numbers) + 1, bool)
        is_segment_start[np.searchsorted(words.starts, delimiter_offsets)] = (
            is_segment_start[words.bounds]
        ) = True
        segment_bounds = np.flatnonzero(is_segment_start)
        self.room = np.repeat(segment_bounds[1:], np.diff(segment_bounds)) - np.arange(
            len(self.numbers)
        )

    def phrase_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = _hash_texts(self.languages)[self.language_numbers[starts]]
        for offset in range(length):
            hashes = mix64(hashes + self.word_hashes[self.numbers[starts + offset]])
        return hashes

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        words = [
            self.vocabulary.take(self.numbers[starts + offset])
            for offset in range(length)
        ]
        return (
            pc.binary_join_element_wise(*words, " ")
            if length
            else pa.repeat("", len(starts))
        )


def compute_frequent_stripes(
    texts_df: DataFrame, longest: int, min_count: int
) -> DataFrame:
    """Return the merged stripes of all prefixes shorter than ``longest`` words that occur at least ``min_count`` times.

    ``texts_df`` needs a non-null ``lang`` column and a ``text`` column. Each output row has a ``lang``, a ``prefix``,
    a ``next`` map of the extensions that also reach ``min_count``, their maximum count as ``most``, and the ``total``
    of all occurrences. A hot prefix has one row per shard. The empty prefix, whose extensions are single words, is
    always included.

    Runs one pass per prefix length, with Apriori pruning: a phrase can be frequent only if it is also frequent without
    its first word and without its last, so all other continuations share a single count. Hashes only drive the
    pruning; counts are keyed by the words themselves and are exact.
    """
    sc = texts_df.sparkSession.sparkContext
    num_partitions = get_shuffle_partitions(texts_df)
    empty = np.zeros(0, np.int64)
    match_all = ~np.zeros(1, np.uint64)
    prefix_filter = _PrefixFilter(
        0, match_all, empty, empty, usual_shards=num_partitions
    )
    result_df = None
    num_buckets = num_partitions
    for length in range(longest):
        broadcast_filter = sc.broadcast(prefix_filter)
        packed_df = map_batches(
            texts_df,
            partial(
                _build_packed_stripes, prefixes=broadcast_filter, buckets=num_buckets
            ),
            _PACKED_STRIPES_SCHEMA,
        )
        shuffled_df = packed_df.repartitionById(
            num_partitions, (col("bucket") % num_partitions).cast("int")
        ).sortWithinPartitions("bucket")
        merged_df = map_batches(
            shuffled_df,
            partial(_merge_stripes, min_count=min_count),
            f"{_STRIPE_SCHEMA}, total long, most long",
        )
        stripes_df = materialize(
            merged_df.filter(
                f"total >= {min_count} OR shard <> {_UNSHARDED} OR prefix = ''"
            ),
            "stripes",
        )
        broadcast_filter.destroy()
        if not length:
            num_buckets = max(
                num_partitions,
                (stripes_df.agg(F.sum("total")).first()[0] or 0) // WORDS_PER_BUCKET,
            )
        result_df = stripes_df if result_df is None else result_df.union(stripes_df)
        if length + 1 < longest:
            prefix_filter = _build_prefix_filter(
                explode_extensions(stripes_df), length + 1
            )
    return result_df


def explode_extensions(stripes_df: DataFrame) -> DataFrame:
    """Explode stripes into one row per extension, with columns ``lang``, ``phrase`` and ``count``."""
    exploded_df = stripes_df.select(
        "lang", "prefix", explode("next").alias("word", "count")
    )
    return exploded_df.selectExpr(
        "lang", "concat_ws(' ', nullif(prefix, ''), word) AS phrase", "count"
    )


def _build_prefix_filter(phrases_df: DataFrame, length: int) -> _PrefixFilter:
    size = min(phrases_df.count() // _PREFIXES_PER_CELL + 1, MAX_FILTER_CELLS)

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            hashes = _TokenizedChunk(batch).phrase_hashes(
                np.arange(len(batch)) * length, length
            )
            yield hashes.view(np.int64), _bloom_cell_indices(
                hashes, size
            ), _bloom_bit_masks(hashes).view(np.int64), batch["count"]

    schema = "hash long, cell long, bits long, count long"
    with staged(
        map_batches(
            phrases_df.withColumnRenamed("phrase", "text"), hash_phrases, schema
        )
    ) as hashed_df:
        nonzero_cells = (
            hashed_df.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        )
        hot_df = hashed_df.filter(col("count") > OCCURRENCES_PER_SHARD).orderBy(
            desc("count"), "hash"
        )
        hot_prefixes = (
            hot_df.select("hash", "count")
            .limit(MAX_SHARDED_PREFIXES)
            .toArrow()
            .sort_by("hash")
        )
    cells = np.zeros(size, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    shard_counts = hot_prefixes["count"].to_numpy() // OCCURRENCES_PER_SHARD + 1
    return _PrefixFilter(
        length, cells.view(np.uint64), hot_prefixes["hash"].to_numpy(), shard_counts
    )


def _build_packed_stripes(
    batches: Iterator[pa.RecordBatch], prefixes: Broadcast, buckets: int
) -> Iterator[tuple]:
    for batch in filter(len, batches):
        stripes = pa.concat_batches(
            [
                _build_chunk_stripes(_TokenizedChunk(rows), prefixes.value)
                for rows in _split_into_chunks(batch, "text")
            ]
        )
        if len(stripes):
            yield _pack_stripes(_sum_stripes(stripes), buckets)


def _split_into_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy()
    )
    return (
        batch[start:end]
        for start, end in pairwise(run_bounds(offsets[:-1] // _CHUNK_BYTES).tolist())
    )


def _build_chunk_stripes(
    chunk: _TokenizedChunk, prefixes: _PrefixFilter
) -> pa.RecordBatch:
    """Build a chunk's stripes, using the empty word as a sentinel for segment ends and pruned continuations."""
    length = prefixes.length
    sentinel_id = len(chunk.vocabulary)
    starts = np.flatnonzero(chunk.room >= length)
    hashes = chunk.phrase_hashes(starts, length)
    passes_filter = prefixes.admit(hashes)
    starts = starts[passes_filter]
    shard_counts = prefixes.shards_of(hashes[passes_filter])

    is_candidate_start = np.full(len(chunk.room) + 1, length == 0)
    is_candidate_start[starts] = True
    is_extendable = (chunk.room[starts] > length) & is_candidate_start[starts + 1]
    next_word_ids = np.where(
        is_extendable, chunk.numbers.take(starts + length, mode="clip"), sentinel_id
    )
    shard_hashes = np.append((chunk.word_hashes >> 1).astype(np.int64), 0)
    shard_ids = shard_hashes[next_word_ids] % shard_counts

    stripe_ids = shard_ids * len(chunk.languages) + chunk.language_numbers[starts]
    for offset in range(length):
        stripe_ids = factorize(
            stripe_ids * sentinel_id + chunk.numbers[starts + offset]
        )
    representatives = np.zeros(stripe_ids.max(initial=0) + 1, np.int64)
    representatives[stripe_ids] = np.arange(len(stripe_ids))
    entry_keys, counts = np.unique(
        stripe_ids * (sentinel_id + 1) + next_word_ids, return_counts=True
    )
    entry_stripe_ids, word_ids = np.divmod(entry_keys, sentinel_id + 1)
    bounds = run_bounds(entry_stripe_ids)
    representatives = representatives[entry_stripe_ids[bounds[:-1]]]
    columns = [
        chunk.languages.take(chunk.language_numbers[starts[representatives]]),
        chunk.phrases(starts[representatives], length),
        np.where(
            shard_counts[representatives] > 1, shard_ids[representatives], _UNSHARDED
        ).astype(np.int32),
        pa.MapArray.from_arrays(
            bounds,
            pa.concat_arrays([chunk.vocabulary, pa.array([""])]).take(word_ids),
            counts,
        ),
    ]
    return pa.record_batch(columns, [*_STRIPE_KEY, "next"])


def _pack_stripes(stripes: pa.RecordBatch, buckets: int) -> tuple:
    bucket_ids = (
        (_hash_texts(stripes["prefix"]) >> 2).astype(np.int64)
        + stripes["shard"].to_numpy()
    ) % buckets
    order = np.argsort(bucket_ids)
    stripes = stripes.take(order)
    bucket_bounds = run_bounds(bucket_ids[order])
    languages = stripes["lang"].dictionary_encode()
    lang_shard_ids = np.column_stack(
        [languages.indices.to_numpy(), stripes["shard"].to_numpy()]
    )
    bounds, words, counts = _flatten_map_entries(stripes["next"])
    return (
        bucket_ids[order[bucket_bounds[:-1]]],
        [languages.dictionary.to_pylist()] * (len(bucket_bounds) - 1),
        _join_strings(stripes["prefix"], bucket_bounds, "\n"),
        to_binary_array(lang_shard_ids.astype("<i4").ravel(), 2 * bucket_bounds),
        _join_strings(_join_strings(words, bounds, " "), bucket_bounds, "\n"),
        to_binary_array(counts.astype("<i4"), bounds[bucket_bounds]),
    )


def _join_strings(texts: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, texts), separator)


def _unpack_stripes(packed: pa.RecordBatch) -> pa.RecordBatch:
    lang_shard_ids, counts = (
        np.frombuffer(b"".join(packed[name].to_pylist()), "<i4")
        for name in ("numbers", "counts")
    )
    prefixes = pc.split_pattern(packed["prefixes"], "\n")
    words = pc.split_pattern(pc.split_pattern(packed["words"], "\n").values, " ")
    next_counts = pa.MapArray.from_arrays(
        words.offsets, words.values, counts.astype(np.int64)
    )
    language_offsets = (
        packed["languages"].offsets.take(prefixes.value_parent_indices()).to_numpy()
    )
    languages = packed["languages"].values.take(language_offsets + lang_shard_ids[::2])
    return pa.record_batch(
        [languages, prefixes.values, lang_shard_ids[1::2], next_counts],
        [*_STRIPE_KEY, "next"],
    )


def _merge_stripes(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[tuple]:
    """Merge packed stripes. The input must be sorted by bucket, so only one bucket's sums are in memory at a time."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch["bucket"].to_numpy()))
    )
    for _, bucket_runs in groupby(runs, key=lambda packed: packed["bucket"][0].as_py()):
        sums = []
        for packed in chain.from_iterable(
            _split_into_chunks(run, "words") for run in bucket_runs
        ):
            sums = [_sum_stripes(pa.concat_batches([*sums, _unpack_stripes(packed)]))]
        yield _finalize_stripes(*sums, min_count)


def _sum_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Group stripes by key and sum them element-wise."""
    group_ids = 0
    for name in _STRIPE_KEY:
        group_ids = factorize(
            group_ids * len(stripes)
            + stripes[name].dictionary_encode().indices.to_numpy()
        )
    bounds, words, counts = _flatten_map_entries(stripes["next"])
    words = words.dictionary_encode()
    entry_keys = (
        np.repeat(group_ids, np.diff(bounds)) * len(words.dictionary)
        + words.indices.to_numpy()
    )
    order = np.argsort(entry_keys)
    run_starts = run_bounds(entry_keys[order])[:-1]
    entry_group_ids, word_ids = np.divmod(
        entry_keys[order[run_starts]], len(words.dictionary)
    )
    sums = np.add.reduceat(counts[order], run_starts)
    next_counts = pa.MapArray.from_arrays(
        run_bounds(entry_group_ids), words.dictionary.take(word_ids), sums
    )
    return (
        stripes.select(_STRIPE_KEY)
        .take(np.unique(group_ids, return_index=True)[1])
        .append_column("next", next_counts)
    )


def _finalize_stripes(stripes: pa.RecordBatch, min_count: int) -> tuple:
    bounds, words, counts = _flatten_map_entries(stripes["next"])
    is_frequent = (counts >= min_count) & (pc.binary_length(words).to_numpy() > 0)
    frequent_extensions = pa.MapArray.from_arrays(
        lengths_to_offsets(is_frequent)[bounds],
        words.filter(is_frequent),
        counts[is_frequent],
    )
    totals = np.add.reduceat(counts, bounds[:-1])
    max_counts = np.maximum.reduceat(counts * is_frequent, bounds[:-1])
    return *stripes.select(_STRIPE_KEY).columns, frequent_extensions, totals, max_counts


def _flatten_map_entries(
    map_array: pa.MapArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    bounds = map_array.offsets.to_numpy()
    entry_range = slice(bounds[0], bounds[-1])
    return (
        bounds - bounds[0],
        map_array.keys[entry_range],
        map_array.items[entry_range].to_numpy(),
    )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = concat_utf8(texts)
    return hash_spans(data, offsets[:-1], offsets[1:] - 1)


def _bloom_cell_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(size) >> 32).astype(np.int64)


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
