"""Reference SQL for the deterministic queries, as DuckDB SQL over the tables.

Each ``sql/<name>.sql`` states what the query function of the same name in
``tripmart.plans`` returns, with the warehouse tables registered as views
under their names. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL named ``name`` (without the ``.sql`` suffix)."""
    return resources.files("tripmart.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    folder = resources.files("tripmart.plans").joinpath("sql")
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))
