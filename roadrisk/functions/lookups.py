"""Column expressions for static lookup tables."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Code = int | str


def literal(value: Code | None) -> str:
    """Format a value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def lookup(
    key: str, mapping: Mapping[Code, Code], default: Code | None = None
) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` if the key is null or missing.

    A map literal evaluates the key once. A CASE expression repeats it in every branch, and a few of those in one stage
    make the generated method too large for the JVM to compile.
    """
    entries = ", ".join(
        f"{literal(code)}, {literal(value)}" for code, value in mapping.items()
    )
    return expr(f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})")
