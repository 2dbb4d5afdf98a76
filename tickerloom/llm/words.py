"""Vectorised word splitting and shingling of text batches, using flat arrays instead of a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\v\f\r"

_IS_NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONGEST_VECTORISED_SPAN = 64


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of one byte buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` has the words in ``range(bounds[i], bounds[i + 1])``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def shingle_starts(self, size: int) -> np.ndarray:
        """Return the index of the first word of every ``size``-word shingle. Shingles never span texts."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``shingle_starts`` and a 64-bit hash of each shingle."""
        num_windows = max(len(self.starts) - size + 1, 0)
        rolling_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, size):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes += self.hashes[offset : offset + num_windows]
        start_indices = self.shingle_starts(size)
        return start_indices, mix64(rolling_hashes[start_indices])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts have no words."""
    return _split(texts, _IS_NOT_SPACE)


def split_on_separators(texts: pa.Array, separators: str) -> Words:
    """Split texts on the ASCII ``separators``, which must include the space character. Null texts have no words."""
    return _split(texts, bytes(chr(byte) not in separators for byte in range(256)))


def dictionary_encode_words(
    words: Words, separators: str = WHITE_SPACE
) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary indices and dictionary of words split on ``separators``. Distinct words never collide."""
    offsets = pa.py_buffer(
        lengths_to_offsets(words.ends - words.starts).astype(np.int32)
    )
    word_buffer = pa.py_buffer(words.data.translate(None, separators.encode()))
    encoded = pa.StringArray.from_buffers(
        len(words.starts), offsets, word_buffer
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode integer ``values`` as dense, zero-based codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric terms. Null texts have no terms."""
    normalised = pc.replace_substring_regex(
        fold_case(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _split(normalised, _IS_ALPHANUMERIC)


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace the sharp s with "ss" to match its uppercase spelling."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), "ß", "ss")


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8 with a space after each, and return the bytes and ``len(texts) + 1`` offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return (
        padded.buffers()[2].slice(0, offsets[-1]).to_pybytes() if len(texts) else b""
    ), offsets


def _split(texts: pa.Array, word_byte_table: bytes) -> Words:
    data, offsets = concat_utf8(texts)
    is_word_byte = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
    starts, ends = np.ascontiguousarray(
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, computed eight bytes at a time and vectorised across spans."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONGEST_VECTORISED_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(data[starts[index] : ends[index]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: their cumulative sum with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean ``values`` between consecutive ``bounds``. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[bounds])
