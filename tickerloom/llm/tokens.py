"""Batch encoding of texts to token ids with a ``tokenizers`` definition."""

import string
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tickerloom.llm.words import (
    WHITE_SPACE,
    hash_spans,
    concat_utf8,
    lengths_to_offsets,
    concat_ranges,
)

_SLOTS = 1 << 21
_POOL_TOKENS = 1 << 23
_WORDS_PER_CALL = 256
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_PROBE_TEXT = (
    "It's  a\tTEST, isn't it?!\n(Re-read: 3.14 €, naïve café; x_y a'b 'll 日本語.)"
)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer with an end-of-word suffix encodes each word independently, so the ids of recent words are cached in a
    fixed-size hash table and only cache misses are tokenized. This is about ten times faster. Other tokenizers, and any
    that encode the probe text differently word by word, fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(suffix)
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._byte_classes, self._bare = (
                self._classify_bytes(),
                self._bare_tokenizer(),
            )
            self._forget()
            probe = pa.array([_PROBE_TEXT])
            self._by_word = np.array_equal(
                self._encode_words(probe)[0], self._encode_whole(probe)[0]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets into them. Nulls are treated as empty."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = concat_utf8(texts)
        starts, ends = self._word_spans(data)
        hashes = hash_spans(data, starts, ends)
        if self._used > _POOL_TOKENS:
            self._forget()

        entries = self._table[(hashes % _SLOTS).view(np.int64)]
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        spans = zip(
            starts[cache_misses[first_indices]].tolist(),
            ends[cache_misses[first_indices]].tolist(),
        )
        new_entries = self._learn(
            [data[start:end].decode() for start, end in spans], new_hashes
        )
        self._table[(new_hashes % _SLOTS).view(np.int64)] = new_entries
        entries[cache_misses] = new_entries[inverse]

        ids = self._pool[concat_ranges(entries["start"], entries["length"])]
        return (
            ids,
            lengths_to_offsets(entries["length"])[np.searchsorted(starts, offsets)],
        )

    def _word_spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets, splitting on whitespace and where punctuation follows a letter."""
        classes = np.frombuffer((b" " + data).translate(self._byte_classes), np.uint8)
        previous, current = classes[:-1], classes[1:]
        is_split = (previous == _LETTER) & (current == _MARK)
        is_start = (previous == _SPACE) & (current != _SPACE)
        is_end = (previous != _SPACE) & (current == _SPACE)
        return np.flatnonzero(is_start | is_split), np.flatnonzero(is_end | is_split)

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        """Encode ``words``, append their ids to the token pool and return their cache entries."""
        entries = np.zeros(len(words), self._table.dtype)
        entries["hash"] = hashes
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        is_ascii = np.fromiter(map(str.isascii, words), bool, len(words))
        for letters_only, mask in (
            (True, is_alpha & is_ascii),
            (True, is_alpha & ~is_ascii),
            (False, ~is_alpha),
        ):
            for group in batched(np.flatnonzero(mask).tolist(), _WORDS_PER_CALL):
                ids, bounds = self._encode_group(
                    [words[index] for index in group], letters_only
                )
                indices = np.array(group)
                entries["start"][indices], entries["length"][indices] = self._store(
                    ids
                ) + bounds[:-1], np.diff(bounds)
        return entries

    def _encode_group(
        self, words: list[str], letters_only: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        if letters_only:
            # Each word yields at least one end-of-word token, so if the counts match, those tokens delimit the words.
            text = " ".join(words)
            use_bare_tokenizer = self._bare is not None and text.isascii()
            ids = np.array(
                (
                    self._ids_of(text.lower(), self._bare)
                    if use_bare_tokenizer
                    else self._ids_of(text)
                ),
                np.uint32,
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return ids, np.concatenate(([0], word_ends))
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )

    def _ids_of(self, text: str, tokenizer: Tokenizer | None = None) -> list[int]:
        return (
            (tokenizer or self._tokenizer)
            .encode_batch_fast([text], add_special_tokens=False)[0]
            .ids
        )

    def _bare_tokenizer(self) -> Tokenizer | None:
        """Return a tokenizer with the same model that only splits on whitespace, or None if it is not equivalent.

        It is equivalent if the original normalisation and pre-tokenization only lowercase words of ASCII letters.
        """
        bare_tokenizer = Tokenizer(self._tokenizer.model)
        probe = " ".join([string.ascii_letters, *string.ascii_letters, "iPod"])
        bare_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        is_equivalent = self._ids_of(probe.lower(), bare_tokenizer) == self._ids_of(
            probe
        ) and not any(map(str.isalpha, added_tokens))
        return bare_tokenizer if is_equivalent else None

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, 2 * self._used)
        self._pool[start : self._used] = ids
        return start

    def _forget(self) -> None:
        self._table = np.zeros(
            _SLOTS, [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._pool = np.empty(2 * _POOL_TOKENS, np.uint32)
        self._used = 0

    def _classify_bytes(self) -> bytes:
        """Build the byte-to-class translation table. Punctuation used in a special token never splits a word."""
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        classes = dict.fromkeys(WHITE_SPACE, _SPACE) | dict.fromkeys(
            string.ascii_letters, _LETTER
        )
        classes |= dict.fromkeys(set(string.punctuation) - set(special_chars), _MARK)
        return bytes(classes.get(chr(byte), _OTHER) for byte in range(256))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder for this worker process, so that its word cache is reused across tasks."""
    return TextEncoder(definition)
