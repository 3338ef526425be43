"""Reference implementations of the queries in DuckDB SQL.

Tests compare the Spark jobs against these statements, which favour clarity over speed and share no
code with the jobs. Input tables must be registered as views. `{{name}}` includes another statement.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all bundled SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), template)
