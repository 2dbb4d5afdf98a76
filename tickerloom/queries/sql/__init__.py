"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

Each file is one SELECT over the input tables. A line ``-- uses: a, b`` names the other files that it selects from.
``<a>`` stands for the whole of another definition, for use under tables that have been redefined.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"(?<=\()<(\w+)>(?=\))")


def names() -> list[str]:
    """The names of all definitions, those of intermediate steps included."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def build_sql(name: str) -> str:
    """The SQL of that name as one statement, with everything that it uses as common table expressions."""
    texts: dict[str, str] = {}

    def add(part: str) -> None:
        text = files(__name__).joinpath(f"{part}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                add(used)
        texts.setdefault(
            part, _INCLUDE_PATTERN.sub(lambda included: build_sql(included[1]), text)
        )

    add(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in texts.items())
        + f"\nSELECT * FROM {name}"
    )
