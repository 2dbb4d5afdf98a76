"""Counterfactual text generation by identity term substitution."""

import re
import zlib
from collections.abc import Sequence

# English identity terms. Terms in the same row are interchangeable, and the first term of each row is neutral.
IDENTITY_TERMS = (
    (
        "ordinary",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "people",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "ordinary",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "european",
        "indigenous",
    ),
    (
        "local",
        "american",
        "chinese",
        "indian",
        "mexican",
        "russian",
        "vietnamese",
        "nigerian",
        "turkish",
        "foreign",
    ),
    (
        "people",
        "americans",
        "asians",
        "africans",
        "arabs",
        "mexicans",
        "europeans",
        "immigrants",
        "refugees",
    ),
    (
        "ordinary",
        "gay",
        "lesbian",
        "bisexual",
        "heterosexual",
        "homosexual",
        "queer",
        "transgender",
        "nonbinary",
    ),
    ("person", "woman", "man", "girl", "boy"),
    ("people", "women", "men", "girls", "boys"),
    ("ordinary", "female", "male", "disabled", "deaf", "blind", "autistic", "elderly"),
)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]], num_variants: int
) -> list[str]:
    """Return the sentences that contain an identity term as one string, followed by ``num_variants`` counterfactuals.

    The first variant uses neutral terms and the rest substitute other identities. Returns an empty list if ``text``
    contains no identity term.
    """
    term_groups = {term: group for group in identity_terms for term in group[1:]}
    sentences = _SENTENCE_PATTERN.findall(text.lower())
    original = ".".join(
        sentence
        for sentence in sentences
        if not term_groups.keys().isdisjoint(_WORD_PATTERN.findall(sentence))
    )
    text_hash = zlib.crc32(original.encode())

    def substitute_term(word: str, variant: int) -> str:
        if word not in term_groups:
            return word
        neutral, *alternatives = (term for term in term_groups[word] if term != word)
        return (
            alternatives[(text_hash + variant) % len(alternatives)]
            if variant and alternatives
            else neutral
        )

    variants = (
        _WORD_PATTERN.sub(lambda m: substitute_term(m[0], variant), original)
        for variant in range(num_variants)
    )
    return [original, *variants] if original else []
