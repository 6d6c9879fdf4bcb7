"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each ``<job>.sql`` file reads the landed tables as views named after them. A
shared prelude of macros projects the landed JSON the way the jobs do, written
independently of the Spark code so the two do not share a mistake.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "prelude.sql"


def prelude() -> str:
    return resources.files(__package__).joinpath(PRELUDE).read_text()


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != PRELUDE:
            out[entry.name[:-4]] = prelude() + "\n" + entry.read_text()
    return out
