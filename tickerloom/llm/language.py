"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. A trigram binds its three letters by multiplying their vectors,
each rotated by its position. A text's profile bundles (sums) its trigram vectors, and a language's prototype bundles
the profiles of its texts. The predicted language is the one whose prototype has the highest cosine similarity.
See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.llm.characters import SMALL_LETTER, character_kinds, to_code_points
from tickerloom.llm.tasks import map_batches, apply_text_udf, iter_text_slices
from tickerloom.llm.words import mix64, run_bounds

UNDETERMINED_LANGUAGE = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1024
_TEXT_BATCH_SIZE = 64
_TRIGRAM_BATCH_SIZE = 512
# Prototypes are summed as fixed-point integers so that the result does not depend on task completion order.
_FIXED_POINT_SCALE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in ascending order, each with a unit-length prototype vector."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``, the cosine similarity clipped at zero.

        Texts that are null or have no letters get ``UNDETERMINED_LANGUAGE`` with a score of zero, as do all texts if no
        language was fitted. Ties go to the language that sorts first. Long texts are not truncated, and identical texts
        get identical results. No other column is read.
        """
        broadcast_profiles = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: broadcast_profiles.value.nearest(texts),
            "language string, score double",
            text,
        )

    def nearest(self, texts: pa.Array) -> pa.Array:
        profiles = np.vstack(
            [
                bundle(*compute_trigram_weights(batch))
                for _, batch in _iter_text_batches(texts)
            ]
        )
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        cosines = profiles @ self.prototypes.T / np.maximum(norms, 1e-9)
        candidate_scores = np.hstack([np.where(norms > 0, -2, 0), cosines])
        predictions = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            candidate_scores.argmax(axis=1)
        )
        scores = candidate_scores.max(axis=1).clip(0, 1).round(5)
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])


def fit_language_profiles(
    documents: DataFrame, language_column: str = "lang", text_column: str = "text"
) -> LanguageProfiles:
    """Fit prototypes on all labelled rows that contain a letter. Rows are weighted equally, including duplicates.

    Empty input produces no languages. Other columns are ignored, regardless of name. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages; this limit bounds task memory and the data that is collected and broadcast.
    """
    labelled = documents.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).cast("string").alias("text"),
    )
    if labelled.select("language").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    totals = (
        map_batches(
            labelled.dropna(),
            _bundle_by_language,
            "language string, dimension int, total long",
        )
        .groupBy("language", "dimension")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by([("language", "ascending"), ("dimension", "ascending")])
    )
    prototypes = totals["total"].to_numpy().reshape(-1, DIMENSIONS).astype(float)
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(
        totals["language"].to_pylist()[::DIMENSIONS], prototypes.astype(np.float32)
    )


def compute_trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as rows of three code points, and a ``[text, trigram]`` matrix of weights.

    Each weight is the square root of the trigram's count. Letters are lowercased, and each run of non-letters or text
    boundaries is collapsed to a single space.
    """
    lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
    code_points = to_code_points(" " + " ".join(lowercased) + " ")
    is_letter = character_kinds().take(code_points) >= SMALL_LETTER
    positions = np.flatnonzero(is_letter | np.append(True, is_letter[:-1]))
    symbols = np.where(is_letter, code_points, ord(" "))[positions]
    text_ends = np.cumsum([len(text) + 1 for text in lowercased])
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(positions, text_ends, "right"), prepend=0),
    )

    is_present = np.bincount(symbols) > 0
    alphabet = np.flatnonzero(is_present)
    codes = (np.cumsum(is_present) - 1).take(symbols)
    bits = len(alphabet).bit_length()
    keys = (
        (text_indices[1:-1] << bits | codes[:-2]) << bits | codes[1:-1]
    ) << bits | codes[2:]
    keys = np.sort(keys[text_indices[1:-1] == text_indices[2:]])
    bounds = run_bounds(keys)
    rows, trigrams = np.divmod(keys[bounds[:-1]], 1 << 3 * bits)
    distinct_trigrams, columns = np.unique(trigrams, return_inverse=True)

    weights = np.zeros((len(texts), len(distinct_trigrams)), np.float32)
    weights[rows, columns] = np.sqrt(np.diff(bounds))
    return (
        alphabet[
            distinct_trigrams[:, None] >> np.array([2 * bits, bits, 0])
            & (1 << bits) - 1
        ],
        weights,
    )


def letter_bits(letters: np.ndarray) -> np.ndarray:
    """Return each code point's random vector, bit-packed at 64 dimensions per integer. A set bit represents -1."""
    return mix64(
        letters.astype(np.uint64)[:, None] << 32
        | np.arange(DIMENSIONS // 64, dtype=np.uint64)
    )


def bundle(trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row of ``weights``. On packed bits, multiplication is XOR."""
    negative_sums = np.zeros((len(weights), DIMENSIONS), np.float32)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
        first, second, third = map(letter_bits, trigrams[batch_slice].T)
        trigram_bits = np.roll(first, 2, axis=1) ^ np.roll(second, 1, axis=1) ^ third
        negative_sums += weights[:, batch_slice] @ np.unpackbits(
            trigram_bits.view(np.uint8), axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def _iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch_slice = slice(start, start + _TEXT_BATCH_SIZE)
        yield batch_slice, texts[batch_slice]


def _bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield partial prototype sums per language. Bundling is linear, so weights are summed before building vectors."""
    totals: dict[str, np.ndarray] = {}
    for batch in iter_text_slices(batches):
        for batch_slice, texts in _iter_text_batches(batch["text"]):
            trigrams, weights = compute_trigram_weights(texts)
            weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)
            labels = batch["language"][batch_slice].dictionary_encode()
            one_hot = (
                np.arange(len(labels.dictionary))[:, None] == labels.indices.to_numpy()
            )
            for language, total in zip(
                labels.dictionary.to_pylist(), bundle(trigrams, one_hot @ weights)
            ):
                totals[language] = totals.get(language, 0) + np.rint(
                    total * _FIXED_POINT_SCALE
                ).astype(np.int64)
    for language, total in totals.items():
        if total.any():
            yield [language] * DIMENSIONS, np.arange(DIMENSIONS), total
