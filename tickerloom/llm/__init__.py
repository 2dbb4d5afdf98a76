"""Operators that turn raw text into training data for language models.

Filtering: ``toxicity``, ``quality_rules``, ``quality_classifier`` and ``language``. Deduplication and contamination:
``near_duplicates``, ``jaccard``, ``passages`` and ``decontamination``. Redaction and formatting: ``pii``, ``chat`` and
``packing``. Vocabulary: ``collocations`` and ``spelling``.

Each operator reads only the specified columns, so other columns may have any name. Texts are processed in full; task
memory is a fixed overhead plus a multiple of the task's longest text. Nothing else in the library imports this package.
"""
