"""Reference implementations of the named queries in plain DuckDB SQL.

Statements are stored in each package's `sql` directory and named after their query. They favor clarity over
scalability, run against views named after the input tables, and provide the expected results for the Spark tests.
A `${name}` placeholder references another statement.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_files())


def load_statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references(_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each `${name}` placeholder with the referenced statement in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
