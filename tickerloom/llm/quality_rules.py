"""Text quality filter: fixed thresholds on text statistics, plus gradient-boosted trees trained on labels."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickerloom.llm.boosting import BoostingConfig, Forest, fit_forest
from tickerloom.llm.tasks import (
    collect_examples,
    sample_labelled_documents,
    to_list_array,
    apply_text_udf,
)
from tickerloom.llm.words import (
    WHITE_SPACE,
    Words,
    concat_utf8,
    run_bounds,
    segment_sums,
    split_words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints on the score: -1 non-increasing, +1 non-decreasing, 0 unconstrained.
FEATURE_DIRECTIONS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
    "repeat_word_share": -1,
    "duplicate_line_share": -1,
    "top_word_share": -1,
    "letter_share": 1,
    "n_words": 1,
    "distinct_word_share": 0,
    "digit_share": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
}


@dataclass(frozen=True)
class QualityRules:
    forest: Forest

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the ``COUNT_NAMES`` fields, ``base_failed``, ``kept`` and the model's ``score``.

        A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts), or if
        more than ``MAX_REPEAT_PERCENT`` percent of its words are repeats. It is kept if it passes the base rules and
        scores at least 0.5. Long texts are not truncated, and identical texts get identical results. No other column
        is read.
        """
        count_fields = ", ".join(f"{name} long" for name in COUNT_NAMES)
        return apply_text_udf(
            self._verdicts,
            f"{count_fields}, base_failed boolean, kept boolean, score double",
            text,
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        word_counts = statistics["n_words"]
        base_failed = (word_counts < MIN_WORDS) | (
            100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
        )
        scores = self.forest.probabilities(_feature_matrix(statistics))
        columns = [
            *(statistics[name] for name in COUNT_NAMES),
            base_failed,
            ~base_failed & (scores >= 0.5),
            scores,
        ]
        return pa.StructArray.from_arrays(
            columns, [*COUNT_NAMES, "base_failed", "kept", "score"]
        )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_size: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityRules:
    """Fit the boosted trees on at most ``sample_size`` documents from ``sample_labelled_documents``; label 1 is good.

    Duplicate rows count once, and rows with a null id or label are ignored. If there are no labelled documents (e.g.
    an empty table), the model accepts everything and only the base rules apply. Other columns may have any name.
    """
    sample = sample_labelled_documents(
        documents, labels, label_column, sample_size, id_column, text_column
    )
    features = apply_text_udf(
        lambda texts: to_list_array(_feature_matrix(compute_text_statistics(texts))),
        "array<double>",
        "text",
    )
    feature_rows, is_good = collect_examples(sample, features, len(FEATURE_DIRECTIONS))
    return QualityRules(
        fit_forest(
            feature_rows, is_good, np.array([*FEATURE_DIRECTIONS.values()]), boosting
        )
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_NAMES`` counts and ``FEATURE_DIRECTIONS`` features, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by a ``REPEAT_WINDOW``-word shingle that occurs more than once in the text.
    """
    words = split_words(texts)
    data, offsets = concat_utf8(texts)
    encoded_texts = [data[start : end - 1] for start, end in pairwise(offsets.tolist())]
    byte_histograms = np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in encoded_texts
        ]
    )
    line_counts, duplicate_line_counts = np.array(
        [_count_lines(content) for content in encoded_texts]
    ).T
    distinct_word_counts, top_word_counts = _word_frequencies(words)
    repeat_word_counts = _count_repeat_words(words)

    def count_chars(characters: str) -> np.ndarray:
        return byte_histograms[:, list(characters.encode())].sum(axis=1)

    non_ascii_chars = byte_histograms[:, 0xC0:].sum(axis=1)
    word_chars = (
        byte_histograms[:, :0x80].sum(axis=1)
        + non_ascii_chars
        - count_chars(WHITE_SPACE)
    )
    per_word, per_character, per_line = (
        1 / np.maximum(total, 1) for total in (words.counts, word_chars, line_counts)
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": repeat_word_counts,
        "symbol_share": count_chars(SYMBOLS) * per_character,
        "capital_share": count_chars(string.ascii_uppercase) * per_character,
        "exclamation_share": count_chars("!") * per_character,
        "repeat_word_share": repeat_word_counts * per_word,
        "duplicate_line_share": duplicate_line_counts * per_line,
        "top_word_share": np.maximum(top_word_counts - 1, 0) * per_word,
        "letter_share": (count_chars(string.ascii_letters) + non_ascii_chars)
        * per_character,
        "distinct_word_share": distinct_word_counts * per_word,
        "digit_share": count_chars(string.digits) * per_character,
        "mean_word_length": word_chars * per_word,
        "words_per_line": words.counts * per_line,
    }


def _feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([statistics[name] for name in FEATURE_DIRECTIONS])


def _count_lines(content: bytes) -> tuple[int, int]:
    non_blank_lines = [
        line for line in content.split(b"\n") if line and not line.isspace()
    ]
    return len(non_blank_lines), len(non_blank_lines) - len(set(non_blank_lines))


def _word_frequencies(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct words and the count of the most frequent word in each text."""
    keys = np.sort(words.owners << 44 | (words.hashes >> 20).view(np.int64))
    bounds = run_bounds(keys)
    text_indices = keys[bounds[:-1]] >> 44
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, text_indices, np.diff(bounds))
    return np.bincount(text_indices, minlength=len(max_counts)), max_counts


def _count_repeat_words(words: Words) -> np.ndarray:
    shingle_starts, shingle_hashes = words.shingles(REPEAT_WINDOW)
    keys = shingle_hashes.view(np.int64) + words.owners[shingle_starts]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        shingle_starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.bounds)
