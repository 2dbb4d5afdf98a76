"""Candidate segment generation and span-level feature extraction for PII detection."""

import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tickerloom.llm.characters import (
    CAPITAL_LETTER,
    DIGIT,
    SPACE,
    character_kinds,
    to_code_points,
)
from tickerloom.llm.words import hash_spans, mix64, lengths_to_offsets, concat_ranges

# Maximum entity length in tokens and in words. Entities never span lines.
MAX_TOKENS, MAX_WORDS = 24, 7
# Saved weights are only valid for the templates, shapes and cues they were trained with. Bump this when those change.
FEATURE_SET_VERSION = 2

# Cue words that precede or are part of PII, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "naming": "name named dear signed regards sincerely",
    "secret": "token secret key apikey bearer",
    "password": "password passwd pwd passphrase passcode",
    "phone": "phone tel telephone mobile fax call",
    "account": "account iban card visa mastercard",
    "id": "ssn passport taxpayer",
    "birth": "born birth birthday dob",
    "street": "street avenue road lane drive boulevard ave rd blvd",
    "month": "january february march april may june july august september october november december",
}
# Cue words that are only informative inside or directly next to a segment.
ADJACENT_CUES = {
    "spelled": "at dot",
    "given": """james john robert michael david william richard thomas daniel paul peter george mary patricia jennifer
        linda elizabeth susan sarah karen emily emma anna laura maria jane alice carlos juan luis pierre marie hans
        ahmed mohammed fatima omar ivan olga priya rahul wei hiroshi""",
    "addressing": "ask asked tell told meet met contact thank thanks invite invited hi hello by with from cc attn",
    "reporting": "said says wrote writes replied explained argued added agreed joined lives works who",
    "particle": "van von der bin",
    "placing": "the a an in near across of",
    "opening": """i we you he she they it this that these those my our your his her their all some no not and but or if
        when then after before for to on as please yesterday today tomorrow""",
    "quarter": "new san los las saint north south east west united great national general",
    "thing": """city river lake island park bay valley states kingdom university college school hospital museum bank
        company corp corporation inc ltd group foundation institute press software systems license licence public
        commons rights reserved policy copyright monday tuesday wednesday thursday friday saturday sunday""",
}
# Four-character prefixes of well-known access keys and API tokens.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_l", "xoxb")
_CUE_WINDOW = 4
_CUE_IDS = {name: cue_id for cue_id, name in enumerate(CUES | ADJACENT_CUES, 1)}
_SEPARATOR = "\n" * _CUE_WINDOW
_NUMBER, _WORD, _CODE = -1, -2, -3
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
_LUHN_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], np.uint8)


class FeatureGroup(NamedTuple):
    """A group of feature templates, evaluated lazily by ``features(rows)``.

    ``seen`` holds a cache key per row. Rows with equal keys have equal features, which is common in prose.
    """

    name: str
    seen: np.ndarray
    features: Callable[[np.ndarray | slice], np.ndarray]


class Tokens:
    """A tokenized batch of texts. A token is an alphanumeric run, a newline, or any other single non-space character.

    The texts are concatenated with newline padding, so neither a segment nor its context crosses into another text.
    ``starts`` and ``ends`` are code point offsets into the concatenation, where text ``i`` begins at ``text_starts[i]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.text_starts = lengths_to_offsets(
            [len(text) + len(_SEPARATOR) for text in texts]
        ) + len(_SEPARATOR)
        code_points = to_code_points(
            _SEPARATOR + _SEPARATOR.join(texts) + "\n" * (MAX_TOKENS + _CUE_WINDOW)
        )
        char_kinds = character_kinds().take(code_points)
        is_alnum = char_kinds >= DIGIT
        continues = np.concatenate(([False], is_alnum[1:] & is_alnum[:-1], [False]))
        in_token = (char_kinds != SPACE) | (code_points == ord("\n"))
        self.starts = np.flatnonzero(in_token & ~continues[:-1])
        self.ends = np.flatnonzero(in_token & ~continues[1:]) + 1

        self._initials, self._is_run = code_points[self.starts], is_alnum[self.starts]
        self._spaced = np.append(True, self.starts[1:] > self.ends[:-1]) | (
            self._initials == ord("\n")
        )
        self._spaced[1:] |= self._initials[:-1] == ord("\n")
        self._words = _hash_words(code_points, self.starts, self.ends)
        self._key_prefixes = _key_prefixes(code_points, self.starts)
        self._describe_shapes(code_points, char_kinds)
        self._limit_segments()
        self._find_cues()
        self._sum_up_forms()

    @property
    def places(self) -> range:
        """Token positions of the texts and their separators, excluding the leading and trailing padding."""
        return range(_CUE_WINDOW, len(self.starts) - MAX_TOKENS - _CUE_WINDOW)

    def candidates(
        self, positions: range, rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end token of each candidate segment that starts in ``positions``.

        ``rows`` optionally selects a subset of ``positions``. A candidate fits the entity length limits, and its first
        and last tokens are alphanumeric or directly inside quotes. It may also start with ``+`` or ``(``.
        """
        window = slice(positions.start - 1, positions.stop + MAX_TOKENS)
        is_quote = np.isin(self._initials[window], to_code_points("\"'"))
        is_joined = ~self._spaced[window]
        is_alnum = self._is_run[window]
        can_start = (
            is_alnum
            | np.isin(self._initials[window], to_code_points("+("))
            | np.roll(is_quote, 1) & is_joined
        )
        can_end = is_alnum | np.roll(is_quote & is_joined, -1)
        rows = np.arange(len(positions)) if rows is None else rows
        starts = rows[can_start[rows + 1]]
        ends = np.flatnonzero(can_end) + positions.start

        end_ranks = np.cumsum(can_end)
        counts = (
            end_ranks[self._farthest_ends[starts + positions.start] - positions.start]
            - end_ranks[starts]
        )
        return (
            np.repeat(starts + positions.start, counts),
            ends[concat_ranges(end_ranks[starts], counts)],
        )

    def reaches(self, positions: range) -> np.ndarray:
        """Return a cache key per position, hashing all inputs to its ``candidates`` and their ``span_view``."""
        starts = np.arange(positions.start, positions.stop)
        return (
            self._forms(starts - 1, self._farthest_ends[starts] + 1)
            + self._preludes[starts]
        )

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the ``[segment, template]`` matrix of hashed features for the segments and their context."""
        groups = [
            *self.opening_views(starts),
            self.span_view(starts, ends),
            *self.closing_views(ends),
        ]
        return np.hstack([group.features(slice(None)) for group in groups])

    def opening_views(self, starts: np.ndarray) -> list[FeatureGroup]:
        """Return the feature groups that depend only on the segment start: context, previous word and first word."""
        cue = self._cue_before[starts]
        prev_word = self._words[starts - 1]
        form_hash = self._forms(starts - 2, starts + 1) + self._preludes[starts]
        cache_keys = _combine_hashes(
            0, (form_hash, self._cue_distance[starts], prev_word * (cue > 0))
        )
        context = FeatureGroup(
            "opening", cache_keys, lambda rows: self._opening_features(starts[rows])
        )
        return [
            context,
            _word_feature_group("before", prev_word),
            _word_feature_group("first", self._words[starts]),
        ]

    def closing_views(self, ends: np.ndarray) -> list[FeatureGroup]:
        """Return the feature groups that depend only on the segment end: context, last word and next word."""
        cache_keys = self._forms(ends - 1, ends + 2) + self._preludes[ends]
        context = FeatureGroup(
            "closing", cache_keys, lambda rows: self._closing_features(ends[rows])
        )
        return [
            context,
            _word_feature_group("last", self._words[ends - 1]),
            _word_feature_group("after", self._words[ends]),
        ]

    def span_view(self, starts: np.ndarray, ends: np.ndarray) -> FeatureGroup:
        """Return the feature group for whole segments and their preceding cues."""
        cache_keys = self._forms(starts, ends) + self._preludes[starts]
        return FeatureGroup(
            "span",
            cache_keys,
            lambda rows: self._span_features(starts[rows], ends[rows]),
        )

    def _opening_features(self, starts: np.ndarray) -> np.ndarray:
        shape = self._shapes[starts]
        cue = self._cue_before[starts]
        boundary = self._spaced[starts], self._classes[starts - 1]
        templates = [
            boundary,
            (*boundary, self._spaced[starts - 1], self._classes[starts - 2]),
            (
                self._spaced[starts],
                self._shapes[starts - 1],
                self._cues[starts - 1],
                shape,
            ),
            (cue, self._cue_distance[starts], shape),
            (cue, self._classes[starts - 1]),
            (cue, self._words[starts - 1] * (cue > 0)),
            (self._cues[starts], shape),
        ]
        return _hash_templates("opening", templates)

    def _closing_features(self, ends: np.ndarray) -> np.ndarray:
        shape = self._shapes[ends - 1]
        boundary = (self._spaced[ends], self._classes[ends])
        templates = [
            boundary,
            (*boundary, self._spaced[ends + 1], self._classes[ends + 1]),
            (self._spaced[ends], self._spaced[ends + 1], self._is_run[ends + 1]),
            (self._spaced[ends], self._shapes[ends], shape),
            (self._cues[ends], self._shapes[ends], shape),
            (self._cues[ends - 1], shape),
        ]
        return _hash_templates("closing", templates)

    def _forms(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of the shapes, spacing, cues and digits of each token range."""
        return (self._form_sums[ends] - self._form_sums[starts]) * self._steps_back[
            starts
        ]

    def _span_features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        def span_sum(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[ends] - prefix_sums[starts]

        shape_hash = self._signature(self._shapes, starts, ends)
        class_hash = self._signature(self._classes, starts, ends)
        num_digits = np.minimum(span_sum(self._digits), 24)
        is_numeric = span_sum(self._lettered) == 0
        luhn_sums = self._luhn[self._digits[ends] % 2, self._digits[[starts, ends]]]
        is_card = (
            is_numeric
            & (num_digits >= 13)
            & (num_digits <= 19)
            & ((luhn_sums[1] - luhn_sums[0]) % 10 == 0)
        )
        num_spaces = self._spaces[ends] - self._spaces[starts + 1]
        num_capitalised = span_sum(self._capitalised)
        cue = self._cue_before[starts]
        key_prefix = self._key_prefixes[starts]
        templates = [
            (np.zeros_like(starts),),
            (shape_hash,),
            (shape_hash, self._cues[starts - 1]),
            (shape_hash, self._cues[starts], span_sum(self._particles)),
            (class_hash,),
            (class_hash, span_sum(self._above_255) > 0),
            (class_hash, cue),
            (ends - starts, num_spaces),
            (cue, num_spaces, ends - starts > 1),
            (num_digits, is_numeric),
            (num_digits, is_numeric, cue),
            (is_card,),
            (is_card, shape_hash),
            (is_card, num_digits, is_numeric),
            (span_sum(self._at_signs), num_spaces),
            (span_sum(self._colons), num_spaces),
            (
                np.minimum(num_capitalised, 4),
                np.minimum(
                    span_sum(self._lettered)
                    - num_capitalised
                    - span_sum(self._particles),
                    2,
                ),
            ),
            (span_sum(self._things) > 0,),
            (key_prefix, num_spaces),
            (
                key_prefix,
                num_spaces,
                np.minimum(self.ends[ends - 1] - self.starts[starts], 64)
                * (key_prefix > 0),
            ),
            (span_sum(self._spelled), num_spaces),
        ]
        return _hash_templates("span", templates)

    def _describe_shapes(self, code_points: np.ndarray, char_kinds: np.ndarray) -> None:
        """Compute each token's coarse class and fine-grained shape, and the prefix sums used by span features."""
        lengths = self.ends - self.starts
        digit_positions = np.flatnonzero(char_kinds == DIGIT)
        self._digits = np.searchsorted(
            digit_positions, np.append(self.starts, len(code_points))
        )
        num_digits = np.diff(self._digits)
        is_number = num_digits == lengths
        is_word = self._is_run & (num_digits == 0)
        is_capitalised = char_kinds[self.starts] == CAPITAL_LETTER
        first_chars = self._initials.astype(int)
        self._classes = np.select(
            [is_number, is_word, self._is_run], [_NUMBER, _WORD, _CODE], first_chars
        )
        case = is_capitalised * (
            1 + (char_kinds[self.ends - 1] == CAPITAL_LETTER) + (lengths == 1)
        )
        num_capitals = np.add.reduceat(
            char_kinds == CAPITAL_LETTER, self.starts, dtype=np.int32
        )
        case += 4 * ((num_capitals > is_capitalised) & (num_capitals < lengths))
        length_bin = np.digitize(lengths, (5, 8, 16, 28))
        self._shapes = self._classes * 32 + np.select(
            [is_number, is_word], [np.minimum(lengths, 20), case], length_bin
        )

        digits = (code_points[digit_positions] - ord("0")).astype(np.uint8)
        is_odd = np.arange(len(digits)) % 2 == 1
        doubled = _LUHN_DOUBLED_DIGITS[digits]
        self._luhn = np.array(
            [
                lengths_to_offsets(np.where(mask, digits, doubled))
                for mask in (is_odd, ~is_odd)
            ]
        )
        above_255 = is_number & (lengths > 3)
        three_digit = np.flatnonzero(is_number & (lengths == 3))
        above_255[three_digit] = (
            code_points[self.starts[three_digit, None] + np.arange(3)] - ord("0")
        ) @ [100, 10, 1] > 255
        self._above_255 = lengths_to_offsets(above_255)
        self._lettered = lengths_to_offsets(self._is_run & ~is_number)
        self._capitalised = lengths_to_offsets(is_capitalised)
        self._at_signs = lengths_to_offsets(self._initials == ord("@"))
        self._colons = lengths_to_offsets(self._initials == ord(":"))
        self._spaces = lengths_to_offsets(self._spaced)

    def _limit_segments(self) -> None:
        """Compute the maximum end of a segment starting at each token."""
        positions = np.arange(len(self.starts))
        word_starts = np.flatnonzero(self._spaced)
        line_ends = np.minimum.accumulate(
            np.where(self._initials == ord("\n"), positions, len(positions))[::-1]
        )[::-1]
        word_ends = word_starts.take(self._spaces[1:] + MAX_WORDS - 1, mode="clip")
        self._farthest_ends = np.minimum(
            np.minimum(line_ends, word_ends), positions + MAX_TOKENS
        )

    def _find_cues(self) -> None:
        """Look up each token's cue ID and the nearest preceding ``CUES`` word within ``_CUE_WINDOW`` tokens."""
        hits, self._cues = np.flatnonzero(
            _CUE_PREFILTER[self._words.astype(np.uint16)]
        ), np.zeros_like(self.starts)
        indices = np.minimum(
            np.searchsorted(_CUE_HASHES, self._words[hits]), len(_CUE_HASHES) - 1
        )
        self._cues[hits] = np.where(
            _CUE_HASHES[indices] == self._words[hits], _CUES_OF_HASHES[indices], 0
        )
        self._spelled, self._particles, self._things = (
            lengths_to_offsets(self._cues == _CUE_IDS[name])
            for name in ("spelled", "particle", "thing")
        )
        positions = np.arange(len(self._cues))
        nearest = np.roll(
            np.maximum.accumulate(
                positions * ((self._cues > 0) & (self._cues <= len(CUES)))
            ),
            1,
        )
        in_window = (positions - nearest <= _CUE_WINDOW) & (nearest > 0)
        self._cue_before, self._cue_distance = (
            self._cues[nearest] * in_window,
            (positions - nearest) * in_window,
        )

    def _sum_up_forms(self) -> None:
        """Precompute prefix sums for the rolling hash. Tokens whose digits or length matter get a unique hash."""
        is_unique = (np.diff(self._digits) > 0) | (self._key_prefixes > 0)
        counted_cues = self._cues * (
            np.diff(self._spelled + self._particles + self._things) > 0
        )
        hashes = _combine_hashes(
            0,
            (
                self._shapes,
                self._spaced,
                counted_cues,
                np.cumsum(is_unique) * is_unique,
            ),
        )
        powers, self._steps_back = (
            np.cumprod(np.full(len(hashes), base))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._form_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self._preludes = _combine_hashes(
            0, (self._cue_before, np.roll(self._cues, 1), self._cues)
        )

    def _signature(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each segment's sequence of ``symbols`` and the spacing between them."""
        signatures = mix64(symbols[starts].view(np.uint64))
        active = np.arange(len(starts))
        for offset in range(1, MAX_TOKENS):
            active = active[ends[active] > starts[active] + offset]
            tokens = starts[active] + offset
            signatures[active] = mix64(
                signatures[active]
                + (2 * symbols[tokens] + self._spaced[tokens]).view(np.uint64)
            )
        return signatures


def _word_feature_group(name: str, word_hashes: np.ndarray) -> FeatureGroup:
    return FeatureGroup(
        name, word_hashes, lambda rows: _hash_templates(name, [(word_hashes[rows],)])
    )


def _hash_templates(
    group_name: str, templates: Sequence[Sequence[np.ndarray]]
) -> np.ndarray:
    base_id = zlib.crc32(group_name.encode()) >> 17
    return np.array(
        [
            _combine_hashes(template_id, parts)
            for template_id, parts in enumerate(templates, base_id)
        ]
    ).T


def _combine_hashes(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id << 48, np.uint64)
    for part in parts:
        hashes += part.astype(np.uint64)
        hashes *= _HASH_BASE
    return mix64(hashes)


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash words by the low byte of each code point with the case bit set, which is enough to distinguish cue words."""
    return hash_spans((code_points.astype(np.uint8) | 0x20).tobytes(), starts, ends)


def _key_prefixes(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the 1-based index of the ``KEY_PREFIXES`` entry found at each token start, or 0 if none matches."""
    prefix_ids = np.zeros(len(starts), np.int64)
    candidates = np.flatnonzero(
        np.isin(code_points[starts], [ord(prefix[0]) for prefix in KEY_PREFIXES])
    )
    leading_chars = (
        code_points[starts[candidates, None] + np.arange(4)].view("<U4").ravel()
    )
    for prefix_id, prefix in enumerate(KEY_PREFIXES, 1):
        prefix_ids[candidates[leading_chars == prefix]] = prefix_id
    return prefix_ids


def _build_cue_table() -> tuple[np.ndarray, np.ndarray]:
    cue_ids = {
        word: _CUE_IDS[name]
        for name, words in (CUES | ADJACENT_CUES).items()
        for word in words.split()
    }
    offsets = lengths_to_offsets([len(word) for word in cue_ids])
    hashes = _hash_words(to_code_points("".join(cue_ids)), offsets[:-1], offsets[1:])
    return np.sort(hashes), np.array([*cue_ids.values()])[np.argsort(hashes)]


_CUE_HASHES, _CUES_OF_HASHES = _build_cue_table()
_CUE_PREFILTER = np.isin(np.arange(1 << 16), _CUE_HASHES.astype(np.uint16))
