"""Independent reference implementations of the queries in DuckDB SQL.

Each statement reads the input tables as views with the same names. ``${name}`` inlines another query's statement or a
fragment from ``shared``.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL for the named query or shared fragment, expanding includes recursively."""
    sql_dir = files(__name__) if has_statement(name) else files(__name__) / "shared"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", template)
