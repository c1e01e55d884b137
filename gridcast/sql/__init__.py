"""SQL statements that state, independently of the DataFrame code, what some jobs return.

Each file is written for DuckDB over the input tables registered as views under their
names (``plays``, ``season_totals``, ``games``, ``teams``); the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
