"""PII detection and masking using regex patterns, plus a semi-Markov CRF for entities that patterns cannot identify."""

from tickerloom.llm.pii.detector import Detector, learn_detector, mask_personal_data
from tickerloom.llm.pii.patterns import BASE_KINDS, Span

__all__ = ["BASE_KINDS", "Detector", "Span", "learn_detector", "mask_personal_data"]
