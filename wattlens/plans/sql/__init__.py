"""Reference SQL of the queries, one DuckDB statement per file.

Each file states what the query of the same name returns, over views named after
the tables (``commune_energy``, ``export_lines``, ``prepared_lines``). The tests run
it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
