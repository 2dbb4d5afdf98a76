"""Annotated training text with no real PII, built by inserting synthetic entities and hard negatives into plain lines.

In the formats below, ``#`` is a digit, ``^`` a capital letter, ``~`` a hexadecimal digit and ``*`` a letter or digit.
A placeholder in braces is filled from the word list or generator method of that name. ``<`` and ``>`` mark the entity.
"""

import random
import re
import string
from collections.abc import Sequence

from tickerloom.llm.pii.patterns import Span, passes_luhn
from tickerloom.llm.pii.segments import ADJACENT_CUES, CUES
from tickerloom.llm.pii.semi_markov import Example

PII_FORMATS = {
    "mailbox": (
        "<{user}@{domain}>",
        "<{user}@{domain}>",
        "mail: <{user}@{domain}>",
        "<{user} [at] {word} [dot] com>",
        "<{user}(at){domain}>",
        "<{user} (at) {domain}>",
    ),
    "host": ("<{octet}.{octet}.{octet}.{octet}>",) * 3 + ("<{long_address}>",) * 2,
    "account": (
        "<{card}>",
        "<{card}>",
        "<{grouped_card}>",
        "{account}{link}<{digits}>",
        "<^^## #### #### #### #### ##>",
        "<^^####################>",
    ),
    "telephone": (
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<+#-###-###-####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "{phone}{link}<### ### ####>",
        "{phone}{link}<0## #######>",
        "{phone}{link}<###-####>",
    ),
    "identifier": (
        "<###-##-####>",
        "{id}{link}<###-##-####>",
        "{id}{link}<#########>",
        "{id}{link}<^########>",
    ),
    "secret": (
        '{secret} = "<{code}>"',
        "{secret}='<{code}>'",
        "api_{secret}=<{code}>",
        '"{secret}": "<{code}>"',
        "{secret}: <{code}>",
        "Bearer <{code}>",
        *["<{access_key}>"] * 3,
        *["<{service_token}>"] * 3,
        *["{password}{assignment}<{chosen_secret}>"] * 6,
        '{password} = "<{chosen_secret}>"',
        '{password}{assignment}"<{scramble}>"',
        "{password}{assignment}'<{word}>'",
        "{password}=<{word}>",
        "{secret} is <{code}>",
    ),
    "name": (
        "{title}. <{person}>",
        "{title} <{person}>",
        "my name is <{person}>",
        "{naming}{link}<{person}>",
        "{addressing} <{full_name}>",
        "{addressing} <{given}>",
        "{opening} <{full_name}>",
        "{word} <{full_name}>",
        "<{full_name}> {reporting}",
        "<{given}> {reporting}",
        "<{full_name}>",
        "<{full_name}> {opening}",
        "<{full_name}>'s",
    ),
    "address": (
        "<{octet} {proper} {street}>",
        "<#### {proper} {street}>",
        "<{octet} {proper} {proper} {street}>",
    ),
    "birthdate": (
        "born on <{date}>",
        "{birth}{link}<{date}>",
        "date of birth: <{date}>",
    ),
}

# Text that looks like PII but is not.
HARD_NEGATIVE_FORMATS = (
    *["{not_a_card}"] * 6,
    "{digits}",
    "order {digits}",
    "{octet}",
    "19##",
    "19##-20##",
    "#.#",
    "version #.#.#",
    "CC BY-NC #.0.",
    "{octet}.{octet}.{octet}",
    *["{not_an_address}"] * 4,
    "$#,###.##",
    "#,###,###",
    "## ## ## ##",
    "+##%",
    "+# ###",
    "##:##:##",
    "ISBN 978-#-###-#####-#",
    "{date}",
    "on {date}",
    "commit {code}",
    "{code}",
    "{shouted}",
    '{word} = "{code}"',
    "@{word}",
    "{word}@{word}",
    "{word}#",
    "{octet} {proper} {proper}",
    "{octet} {word} {street}",
    "the {secret} {word} {octet}",
    "{secret}: {word} {word}",
    "{naming} of the {proper}",
    "{phone} {word} 20##",
    "{account} {octet}",
    "(at {word})",
    *["{password}{assignment}{word} {word}"] * 2,
    "{password} {word} {word} {octet} {word}",
    *["{placing} {proper} {proper}"] * 3,
    *["{quarter} {proper}", "{proper} {thing}", "{sentence_start} {proper}"] * 2,
    "{addressing} {quarter} {proper}",
    "{addressing} {proper} {thing}",
    "{addressing} {word} {word}",
    "{proper} {proper} {thing}",
    "{proper} {thing} {proper}",
    "{proper} {proper} {proper} {proper} {proper}",
    "{proper}. {proper} {word}",
    "{proper}, {proper}",
    "{proper} {word} {proper}",
    "^^^ {proper}",
    "^^^^ ^^^^^",
    "{word}{proper}",
    "{scramble}",
    *["{stutter}"] * 3,
)
_WORD_LISTS = CUES | ADJACENT_CUES
_CAPITALISED_LISTS = ("title", "street", "month", "given", "quarter", "thing")
# Oversample names and secrets because they have the most formats.
_KIND_SAMPLING_POOL = (*PII_FORMATS, "name", "name", "secret", *[None] * 9)
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}


def generate_annotated_lines(
    plain_lines: Sequence[str], count: int, seed: int = 1
) -> list[Example]:
    """Generate ``count`` examples, each with one or two synthetic entities or hard negatives.

    The surrounding text is mostly sampled from ``plain_lines``, or made of random words if there are none.
    """
    generator = _SurrogateGenerator(seed)
    contexts = [words for line in plain_lines if (words := line.split())]
    return [generator.example(contexts) for _ in range(count)]


class _SurrogateGenerator(random.Random):
    def example(self, contexts: list[list[str]]) -> Example:
        words = (
            self.choice(contexts)
            if contexts and self.random() < 0.8
            else [self.word() for _ in range(8)]
        )
        insert_at = self.randint(0, len(words)) if self.random() < 0.85 else 0
        text = " ".join(words[max(insert_at - 4, 0) : insert_at])
        spans = []
        for _ in range(self.choice((1, 1, 1, 2))):
            kind = self.choice(_KIND_SAMPLING_POOL)
            insertion = self._fill(
                self.choice(PII_FORMATS[kind] if kind else HARD_NEGATIVE_FORMATS)
            )
            text = f"{text} {insertion.upper() if self.random() < 0.04 and kind != 'name' else insertion}".lstrip()
            if kind:
                start = text.rindex("<")
                end = text.rindex(">") - 1
                text = text[:start] + text[start + 1 : end + 1] + text[end + 2 :]
                spans.append(Span(kind, start, end))
            text += self.choice(
                (
                    "",
                    "",
                    "",
                    "",
                    "",
                    ",",
                    ".",
                    ")",
                    self.choice("!?;*#$%&") * self.randint(1, 3),
                )
            )
        return " ".join([text, *words[insert_at : insert_at + 3]]), spans

    def _fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            if name := match[1]:
                return self._cue(name) if name in _WORD_LISTS else getattr(self, name)()
            return self.choice(_PLACEHOLDER_ALPHABETS[match[0]])

        return re.sub(r"\{(\w+)\}|[#^~*]", expand_placeholder, template)

    def _any_of(self, *templates: str) -> str:
        return self._fill(self.choice(templates))

    def _cue(self, category: str) -> str:
        word = self.choice(_WORD_LISTS[category].split())
        return (
            word.capitalize()
            if category in _CAPITALISED_LISTS or self.random() < 0.4
            else word
        )

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprstv") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def proper(self) -> str:
        return self.word().capitalize()

    def person(self) -> str:
        return self._any_of("{proper}", "{full_name}", "{full_name}")

    def full_name(self) -> str:
        middle_name = self._any_of(
            *[""] * 7, "^. ", "{proper} ", f"{self._cue('particle').lower()} "
        )
        surname = self._any_of(
            *["{proper}"] * 9, "{proper}-{proper}", "O'{proper}", "Mc{proper}"
        )
        return (
            f"{self._any_of('{given}', '{proper}', '{proper}')} {middle_name}{surname}"
        )

    def sentence_start(self) -> str:
        return self._any_of("{opening}", "{placing}").capitalize()

    def stutter(self) -> str:
        return " ".join(
            [self._any_of("{sentence_start}", "{proper}")] * self.randint(5, 8)
        )

    def assignment(self) -> str:
        return self.choice(
            (" is ", " is ", " was ", ": ", ": ", "=", " = ", " to ", " ", " is now ")
        )

    def chosen_secret(self) -> str:
        compound_formats = (
            "{word}{proper}",
            "{proper}{proper}",
            "{word}#",
            "{proper}##",
            "{word}_{word}#",
        )
        return self._any_of(
            *compound_formats,
            "{word}-{word}-{word}",
            "{code}",
            "{scramble}",
            "{scramble}",
        )

    def scramble(self) -> str:
        num_parts = self.choice((2, 2, 3, 6, 11))
        parts = [
            self._any_of("*", "**", "{word}", "{proper}", "{word}#")
            for _ in range(num_parts)
        ]
        return "".join(part + self.choice("!@#$%^&*()_") for part in parts)[:-1]

    def long_address(self) -> str:
        groups = [self._any_of("~~~~", "~~~~", "~~~", "0000") for _ in range(8)]
        return self.choice(
            (
                ":".join(groups),
                f"{':'.join(groups[: self.randint(1, 3)])}::{':'.join(groups[5:])}",
            )
        )

    def link(self) -> str:
        return self.choice((" ", " ", ": ", ": ", ", ", " is ", " number "))

    def user(self) -> str:
        return self._any_of(
            "{word}", "{word}.{word}", "{word}.##", "{word}##", "{word}_{word}"
        )

    def domain(self) -> str:
        return self._any_of(
            "{word}.com",
            "{word}.org",
            "{word}#.{word}.com",
            "{word}-{word}.net",
            "{word}.co.uk",
        )

    def octet(self) -> str:
        return str(
            self.choice((self.randrange(256), self.randrange(256), self.randrange(20)))
        )

    def not_an_address(self) -> str:
        return ".".join(
            self.sample(
                [
                    str(self.randrange(256, 1000)),
                    self.octet(),
                    self.octet(),
                    self.octet(),
                ],
                4,
            )
        )

    def digits(self) -> str:
        return self._fill("#" * self.randint(8, 12))

    def card(self) -> str:
        payload = self._any_of("4##############", "5##############", "37############")
        return next(
            payload + check_digit
            for check_digit in string.digits
            if passes_luhn(payload + check_digit)
        )

    def grouped_card(self) -> str:
        return self.choice(" -").join(re.findall(".{1,4}", self.card()))

    def not_a_card(self) -> str:
        card = self.choice((self.card, self.card, self.grouped_card))()
        return card[:-1] + self.choice(string.digits.replace(card[-1], ""))

    def code(self) -> str:
        return self._any_of(
            "~" * 32,
            "~" * 40,
            "*" * 20 + "#",
            "*" * 35 + "#",
            "{word}##{word}",
            "{proper}####",
        )

    def access_key(self) -> str:
        alphabet = string.ascii_uppercase + self.choice(("234567", "234567", ""))
        return self.choice(("AKIA", "ASIA")) + "".join(self.choices(alphabet, k=16))

    def service_token(self) -> str:
        suffix_lengths = {
            "AIza": 35,
            "ghp_": 36,
            "gho_": 36,
            "sk_live_": 24,
            "xoxb-############-": 24,
        }
        return self._any_of(
            *(prefix + "*" * length for prefix, length in suffix_lengths.items())
        )

    def shouted(self) -> str:
        return self._any_of(
            "ASIA", "ASIAN", "AKIA{word}", "{word}{word}{word}##"
        ).upper()

    def date(self) -> str:
        numeric_formats = ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##")
        return self._any_of(
            *numeric_formats, "# {month} 19##", "{month} 1#, 19##", "1# {month} 20##"
        )
