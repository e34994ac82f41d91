"""DuckDB SQL that states what some jobs return.

Each ``<job>.sql`` file beside the jobs holds one statement over the landed
tables, registered as views under their table names. Tests run it next to the
Spark job of the same name and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Job name to its SQL statement, for every ``.sql`` file beside the jobs."""
    return {path.stem: path.read_text() for path in sorted(HERE.glob("*.sql"))}
