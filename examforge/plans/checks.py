"""Plain-SQL statements of what some jobs return, kept beside the jobs as their tests.

Each ``<name>.sql`` file in this folder restates one job in standard SQL over the
tables as views named after them. Tests run it on an embedded SQL engine and
compare the rows with the Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
