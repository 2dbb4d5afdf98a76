"""The manifest lists the directories that make up each table. Writing a new manifest file commits a transaction."""

import json
from dataclasses import asdict, dataclass, field

from tickerloom.filesystem import Folder
from tickerloom.warehouse.tables import Table

_MANIFEST_DIR = "_manifests"


@dataclass(frozen=True)
class StoredTable:
    """A committed table snapshot and the ``rules`` enforced on it. Paths are relative to the warehouse root.

    ``taken_in`` lists the external inputs (written outside any job) already ingested into ``folders``. ``origin``
    changes whenever the table is fully overwritten.
    """

    table: Table
    folders: list[str] = field(default_factory=list)
    rules: list[str] = field(default_factory=list)
    taken_in: list[str] = field(default_factory=list)
    origin: str = ""
    last_row_seq: int = 0


def load_manifest(root: Folder) -> dict[str, StoredTable]:
    """Return the committed tables by name, or an empty dict if the warehouse has never been written to."""
    latest_file = root.last_name(f"{_MANIFEST_DIR}/*.json")
    entries = (
        json.loads(root.read_text(f"{_MANIFEST_DIR}/{latest_file}"))
        if latest_file
        else []
    )
    return {
        entry["table"]["name"]: StoredTable(
            **entry | {"table": Table(**entry["table"])}
        )
        for entry in entries
    }


def save_manifest(root: Folder, tables: dict[str, StoredTable]) -> None:
    """Commit the tables by atomically writing the next manifest version."""
    version = (
        int((root.last_name(f"{_MANIFEST_DIR}/*.json") or "0").removesuffix(".json"))
        + 1
    )
    root.write_new_text(
        f"{_MANIFEST_DIR}/{version:012d}.json",
        json.dumps([*map(asdict, tables.values())], indent=1),
    )
