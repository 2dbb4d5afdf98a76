"""Word embeddings trained by random indexing, and pooling into document embeddings.

Each word has a sparse random index vector with a few +1 and -1 entries. Its embedding is the sum of the index vectors
of its context words over all occurrences. The sums take a single pass and can be merged across tasks, so training uses
the full corpus. See Sahlgren, "An Introduction to Random Indexing", 2005.

The embedding table has a fixed size: a word is hashed to one row, and its last three bytes to a second row shared by
all words with that suffix. The word's vector is the sum of both rows. The suffix row provides the signal for rare
words, whose word row is dominated by hash collisions.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.llm.tasks import aggregate_text_counts
from tickerloom.llm.words import Words, hash_spans, split_words

DIMENSIONS = 64
POOLED_DIMENSIONS = 2 * DIMENSIONS
CONTEXT_WINDOW = 2
WORD_ROWS, ENDING_ROWS = 1 << 14, 1 << 13
_SIGNS = (1, -1, 1, -1)
_SUFFIX_BYTES = 3
_WORDS_PER_BATCH = 2048


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of unit-length rows. A row is all zeros if no word with a context word was hashed to it."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, concatenated with the mean absolute difference of consecutive vectors.

        The second half captures consecutive word repetition, which mean pooling cannot. Texts with no words get zeros.
        """
        words = split_words(texts)
        word_rows, suffix_rows = embedding_indices(words)
        sums = np.zeros((len(texts), 2, DIMENSIONS))
        for text_index, (text_start, text_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            previous = np.zeros((1, DIMENSIONS), np.float32)
            for batch_start in range(text_start, text_end, _WORDS_PER_BATCH):
                batch = slice(
                    batch_start, min(batch_start + _WORDS_PER_BATCH, text_end)
                )
                vectors = self.table[word_rows[batch]] + self.table[suffix_rows[batch]]
                sums[text_index] += vectors.sum(axis=0), np.abs(
                    np.diff(vectors, axis=0, prepend=previous)
                ).sum(axis=0)
                previous = vectors[-1:]
        return (
            sums.reshape(len(texts), POOLED_DIMENSIONS)
            / np.maximum(words.counts, 1)[:, None]
        ).astype(np.float32)


def learn_word_vectors(documents: DataFrame, text_column: str = "text") -> WordVectors:
    """Train word vectors on all rows, using ``CONTEXT_WINDOW`` words on each side. Case and punctuation are kept."""
    texts = documents.select(col(text_column).cast("string").alias("text"))
    sums = aggregate_text_counts(
        texts, _accumulate_contexts, (WORD_ROWS + ENDING_ROWS) * DIMENSIONS
    ).reshape(-1, DIMENSIONS)
    return WordVectors(
        (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
            np.float32
        )
    )


def embedding_indices(words: Words) -> np.ndarray:
    """Return each word's embedding table indices: ``[0]`` holds the word rows and ``[1]`` the suffix rows."""
    suffix_hashes = hash_spans(
        words.data, np.maximum(words.starts, words.ends - _SUFFIX_BYTES), words.ends
    )
    return np.array(
        [words.hashes % WORD_ROWS, WORD_ROWS + suffix_hashes % ENDING_ROWS], np.int64
    )


def index_vectors(words: Words) -> list[tuple[int, np.ndarray]]:
    """Return the nonzero entries of the words' index vectors as (sign, dimension per word) pairs."""
    high_bits = (words.hashes >> 32).view(np.int64)
    return [
        (sign, (high_bits >> 8 * entry) % DIMENSIONS)
        for entry, sign in enumerate(_SIGNS)
    ]


def _accumulate_contexts(table: np.ndarray, texts: pa.Array) -> None:
    words = split_words(texts)
    row_offsets = embedding_indices(words) * DIMENSIONS
    entries = index_vectors(words)
    for distance in range(1, CONTEXT_WINDOW + 1):
        left = words.shingle_starts(distance + 1)
        for target, context in ((left, left + distance), (left + distance, left)):
            target_offsets = row_offsets.take(target, axis=1)
            for sign, dimensions in entries:
                np.add.at(table, (target_offsets + dimensions[context]).ravel(), sign)
