"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` runs over views named after the input tables and is
used by the tests to check the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    folder = resources.files("fxvault.plans") / "sql"
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir()
            if entry.name.endswith(".sql")}
