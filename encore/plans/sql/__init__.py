"""DuckDB reference SQL, one file per query, over the input tables as views.

Each ``<query>.sql`` states what the query of that name returns, written
independently of the Spark code, so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the input tables."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
