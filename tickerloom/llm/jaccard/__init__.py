"""Exact Jaccard similarity self-join on word shingles, using partition-based (pigeonhole) filtering."""

from tickerloom.llm.jaccard.join import similar_groups

__all__ = ["similar_groups"]
