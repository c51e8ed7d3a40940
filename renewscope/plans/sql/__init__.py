"""Oracle SQL (DuckDB dialect) stating what each exactly-defined query returns.

Each file reads the input tables registered as views under their own names.
Tests run the file in DuckDB and compare its rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all oracle statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
