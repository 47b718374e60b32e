"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each statement reads the landing tables as views named ``match_files``,
``match_lines`` and ``venue_registry``.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent

REFERENCE_SQL_FILES = {
    "landed_file_listing": _HERE / "sources" / "landed_file_listing.sql",
    "venue_registry_latest": _HERE / "plans" / "venue_registry_latest.sql",
}


def reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in REFERENCE_SQL_FILES.items()}
