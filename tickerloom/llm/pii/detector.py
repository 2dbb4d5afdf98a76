"""Spark API for PII detection: model training, span detection and masking."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, split, xxhash64

from tickerloom.llm.pii.patterns import Span, find_base_spans
from tickerloom.llm.pii.segments import CUES, KEY_PREFIXES
from tickerloom.llm.pii.semi_markov import Example, SemiMarkovModel, fit_semi_markov
from tickerloom.llm.pii.surrogates import generate_annotated_lines
from tickerloom.llm.tasks import is_hash_sampled, apply_text_udf

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_CUE_WORDS_PATTERN = "|".join(
    word
    for name in ("title", "naming", "secret", "password")
    for word in CUES[name].split()
)
_CAPITALISED_PAIR_PATTERN = r"[A-Z]\w+ [A-Z][a-z]"
# Matching lines may contain PII, so they must not be used as negative training examples.
_PII_CANDIDATE_PATTERN = "|".join(
    [
        *KEY_PREFIXES,
        _CAPITALISED_PAIR_PATTERN,
        rf"(?i:[0-9@]|[(\[]\s*(?:at|dot)\b|\b(?:{_CUE_WORDS_PATTERN})\b)",
    ]
)
_LINE_LENGTH_RANGE = (20, 300)


@dataclass(frozen=True)
class Detector:
    """Trained PII detector. Its size scales with the number of training examples, not with the corpus."""

    model: SemiMarkovModel

    def spans(self, text: Column | str) -> Column:
        """Return the text's PII spans as a ``SPANS_SCHEMA`` column, sorted by start offset.

        Includes all spans from ``find_base_spans``, plus the model's spans that they do not fully cover. The model's
        kinds are distinct from the base kinds. Base spans come first when start offsets tie. Null and empty texts have
        no spans, very long texts are searched in full, and identical texts produce identical spans.
        """
        detector_bc = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: pa.array(detector_bc.value.find(texts), _SPANS_ARROW_TYPE),
            SPANS_SCHEMA,
            text,
        )

    def masked(self, text: Column | str) -> Column:
        """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag, and nulls are preserved."""
        detector_bc = SparkSession.active().sparkContext.broadcast(self)

        def mask_batch(texts: pa.Array) -> pa.Array:
            spans_by_row = detector_bc.value.find(texts)
            masked_texts = [
                _mask_spans(texts[row].as_py(), spans)
                for row, spans in enumerate(spans_by_row)
                if spans
            ]
            return pc.replace_with_mask(
                texts,
                pa.array(map(bool, spans_by_row), pa.bool_()),
                pa.array(masked_texts, texts.type),
            )

        return apply_text_udf(mask_batch, "string", text)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        non_blank_rows = pc.indices_nonzero(pc.match_substring_regex(texts, r"\S"))
        contents = texts.take(non_blank_rows).to_pylist()
        spans_by_row = [[] for _ in range(len(texts))]
        for row, content, model_spans in zip(
            non_blank_rows.to_pylist(), contents, self.model.find(contents)
        ):
            base_spans, covered = find_base_spans(content), np.zeros(len(content), bool)
            for _, start, end in base_spans:
                covered[start:end] = True
            extra_spans = [
                span for span in model_spans if not covered[span.start : span.end].all()
            ]
            spans_by_row[row] = sorted(
                base_spans + extra_spans, key=lambda span: span.start
            )
        return spans_by_row


def learn_detector(
    documents: DataFrame,
    text_column: str = "text",
    sample_lines: int = 2000,
    surrogates: int = 6144,
    examples: Sequence[Example] = (),
) -> Detector:
    """Train a detector on ``surrogates`` synthetic entities and hard negatives, plus short hand-labelled ``examples``.

    The surrogates are inserted into at most ``sample_lines`` short lines, hash-sampled from all ``documents``, so the
    model learns what ordinary text in the corpus looks like. Lines that may contain PII are excluded. Lines are
    deduplicated, and empty input still produces a model. Other columns are ignored, regardless of their names.

    Words within and next to a span are used as features, so ``examples`` can supply context cues in any language.
    """
    texts = documents.select(col(text_column).cast("string").alias("text"))
    sampled_df = texts.filter(is_hash_sampled("text", sample_lines, texts.count()))
    lines_df = sampled_df.select(explode(split("text", "\n")).alias("line"))
    short_lines_df = lines_df.filter(
        length("line").between(*_LINE_LENGTH_RANGE)
    ).distinct()
    sampled_rows = (
        short_lines_df.orderBy(xxhash64("line"), "line").limit(sample_lines).collect()
    )
    clean_lines = [
        line for (line,) in sampled_rows if not re.search(_PII_CANDIDATE_PATTERN, line)
    ]
    training_examples = [*generate_annotated_lines(clean_lines, surrogates), *examples]
    shuffled_indices = np.random.default_rng(1).permutation(len(training_examples))
    return Detector(fit_semi_markov([training_examples[i] for i in shuffled_indices]))


def mask_personal_data(
    documents: DataFrame, detector: Detector, text_column: str = "text"
) -> DataFrame:
    """Apply ``Detector.masked`` to ``text_column``, keeping all rows (including duplicates) and all other columns."""
    return documents.withColumn(text_column, detector.masked(text_column))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
