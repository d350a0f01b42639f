"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written to be easy to verify rather than fast. A ``$name`` placeholder
references another statement.
"""

from __future__ import annotations

import re
from importlib import resources


def exists(name: str) -> bool:
    return _sql_path(name).is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining referenced statements as subqueries."""
    sql = _sql_path(name).read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)


def _sql_path(name: str):
    return resources.files(__package__) / "sql" / f"{name}.sql"
