"""Conversion of text to code point arrays, and character class lookup."""

import sys
from functools import cache

import numpy as np

OTHER, SPACE, DIGIT, SMALL_LETTER, CAPITAL_LETTER = range(5)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point. Only 0-9 are digits, and uncased letters count as lowercase."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), OTHER, np.uint8)
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[np.strings.isalpha(characters)] = SMALL_LETTER
    char_classes[np.strings.isupper(characters) & (char_classes == SMALL_LETTER)] = (
        CAPITAL_LETTER
    )
    char_classes[ord("0") : ord("9") + 1] = DIGIT
    return char_classes
