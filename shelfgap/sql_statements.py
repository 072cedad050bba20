"""Load the package's ``.sql`` files, which are DuckDB reference implementations of the queries.

They favour clarity over scalability, and the tests compare the Spark results against them.
A statement reads the input tables by name and can reference another statement as ``${name}``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _files()


def load_statement(name: str) -> str:
    """Load the named statement and expand its references."""
    return expand_statement_refs(_files()[name].read_text(encoding="utf-8"))


def expand_statement_refs(sql: str) -> str:
    """Inline each ``${name}`` reference as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
