"""Sharded BM25 retrieval using corpus-wide statistics and one inverted index per shard."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.llm.tasks import ROW_BYTES, aggregate_text_counts
from tickerloom.llm.words import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_terms,
)

K1, B = 1.2, 0.75
TERM_BITS = 20
NUM_TOPICS = 1 << 16
# Each posting is packed into one integer: the upper bits of the term hash, followed by the document ID.
_DOCUMENT_BITS = 22
_DOCUMENT_MASK = (1 << _DOCUMENT_BITS) - 1
_DENSE_TERM_DIVISOR = 16


@dataclass(frozen=True)
class CorpusStatistics:
    """Statistics shared by all shards. The size is fixed: terms are bucketed by the upper ``TERM_BITS`` of their hash.

    With the corpus sorted by topic, topic ``t`` spans the bytes from ``topic_offsets[t]`` to the next offset.
    """

    idf: np.ndarray
    mean_length: float
    topic_offsets: np.ndarray


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute IDF, mean document length and topic byte offsets over all rows of the ``text`` column."""
    table = aggregate_text_counts(
        texts, _count_terms, (1 << TERM_BITS) + NUM_TOPICS + 2
    )
    doc_freqs, topic_bytes, (num_docs, num_terms) = _split_counts_table(table)
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32),
        max(num_terms, 1) / max(num_docs, 1),
        lengths_to_offsets(topic_bytes),
    )


def assign_topics(terms: Words) -> np.ndarray:
    """Assign each text a topic by MinHash of its terms. Collision probability approximates Jaccard similarity."""
    topics = np.zeros(len(terms.counts), np.int64)
    has_terms = terms.counts > 0
    topics[has_terms] = (
        np.minimum.reduceat(terms.hashes, terms.bounds[:-1][has_terms]) % NUM_TOPICS
    )
    return topics


def _split_counts_table(table: np.ndarray) -> list[np.ndarray]:
    return np.split(table, [1 << TERM_BITS, (1 << TERM_BITS) + NUM_TOPICS])


def _count_terms(table: np.ndarray, texts: pa.Array) -> None:
    doc_freqs, topic_bytes, totals = _split_counts_table(table)
    terms = split_terms(texts)
    term_doc_pairs = np.sort(
        (terms.hashes >> (64 - TERM_BITS)).view(np.int64) << _DOCUMENT_BITS
        | terms.owners
    )
    np.add.at(
        doc_freqs, term_doc_pairs[run_bounds(term_doc_pairs)[:-1]] >> _DOCUMENT_BITS, 1
    )
    np.add.at(
        topic_bytes,
        assign_topics(terms),
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES,
    )
    totals += len(texts), len(terms.starts)


class ShardIndex:
    """Inverted index for one shard. Document IDs are zero-based and follow input order."""

    def __init__(self, batches: Iterable[pa.Array], statistics: CorpusStatistics):
        occurrences, doc_lengths = [], []
        for texts in batches:
            terms = split_terms(texts)
            doc_ids = (terms.owners + len(doc_lengths)).view(np.uint64)
            occurrences.append(
                terms.hashes >> _DOCUMENT_BITS << _DOCUMENT_BITS | doc_ids
            )
            doc_lengths += terms.counts.tolist()
        self.size = len(doc_lengths)

        occurrences = np.sort(np.concatenate(occurrences))
        bounds = run_bounds(occurrences)
        postings = occurrences[bounds[:-1]]
        term_freqs = np.diff(bounds)
        # Drop terms that occur in only one document, since they cannot match a neighbour.
        list_sizes = np.diff(run_bounds(postings >> _DOCUMENT_BITS))
        is_shared = np.repeat(list_sizes > 1, list_sizes)
        postings = postings[is_shared]
        term_freqs = term_freqs[is_shared]
        list_sizes = list_sizes[list_sizes > 1]

        self._list_starts = lengths_to_offsets(list_sizes)
        self._list_sizes = list_sizes
        self._documents = (postings & _DOCUMENT_MASK).view(np.int64)
        self._terms = np.repeat(np.arange(len(list_sizes), dtype=np.int32), list_sizes)
        length_norm = K1 * (1 - B + B * np.array(doc_lengths) / statistics.mean_length)
        idf = statistics.idf[(postings >> (64 - TERM_BITS)).view(np.int64)]
        self._weights = (
            idf * term_freqs * (K1 + 1) / (term_freqs + length_norm[self._documents])
        )

        self._by_document = np.sort(
            self._documents << 32 | np.arange(len(postings))
        ).astype(np.int32)
        self._document_starts = lengths_to_offsets(
            np.bincount(self._documents, minlength=self.size)
        )

        # Also store the longest posting lists as dense rows, which are much faster to sum than sparse postings.
        is_dense_term = list_sizes * _DENSE_TERM_DIVISOR > self.size
        self._rows = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self._dense, dense_mask = (
            np.zeros((is_dense_term.sum(), self.size), np.float32),
            is_dense_term[self._terms],
        )
        self._dense[
            self._rows[self._terms[dense_mask]], self._documents[dense_mask]
        ] = self._weights[dense_mask]

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of ``seed_doc`` as the query."""
        terms = self._terms[
            self._by_document[
                self._document_starts[seed_doc] : self._document_starts[seed_doc + 1]
            ]
        ]
        dense_rows = self._rows[terms]
        posting_indices = concat_ranges(
            self._list_starts[terms[dense_rows < 0]],
            self._list_sizes[terms[dense_rows < 0]],
        )
        sparse_scores = np.bincount(
            self._documents.take(posting_indices),
            self._weights.take(posting_indices),
            self.size,
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)

    def neighbours(self, seed_doc: int, unused: np.ndarray) -> Iterator[int]:
        """Yield the ``unused`` documents by descending score, then by ID, clearing each one's flag in place."""
        scores = np.where(unused, self.scores(seed_doc), -1)
        while unused[best_doc := int(scores.argmax())]:
            scores[best_doc], unused[best_doc] = -1, False
            yield best_doc
