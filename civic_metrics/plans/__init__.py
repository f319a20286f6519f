"""Record-level datasets, measures and analyses, as functions of DataFrames.

Each ``*.sql`` file beside these modules is an independent statement of what the query of the same
name returns, written for DuckDB over the source tables; the test suite compares the Spark result
with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
