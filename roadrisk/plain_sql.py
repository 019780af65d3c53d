"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

Each package keeps these statements in its ``sql`` directory. They define the expected results without regard to scale,
and the tests validate the Spark jobs against them. A ``${name}`` placeholder inlines another statement as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def plain_sql(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its placeholders."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{plain_sql(match[1])})", template)


def has_plain_sql(name: str) -> bool:
    return name in _FILES
