"""Validation rules for search arguments and the sort order of results."""

from roadrisk import codes
from roadrisk.functions.lookups import literal

CRITERIA = ("month", "district", "severity", "hour")
TIME_ORDER = ("date", "hour", "minute", "accident_id")
DEFAULT_LIMIT = 100

BOUNDS = {
    "month": (1, 12),
    "hour": (0, 23),
    "page_limit": (1, 1000),
    "page_offset": (0, 2**62),
}
SEVERITIES = tuple(codes.SEVERITY_CLASSES.values())

# The same rules as a SQL predicate for a table of requests, where null means the argument was omitted.
IS_VALID = " AND ".join(
    [
        f"coalesce({name} BETWEEN {low} AND {high}, true)"
        for name, (low, high) in BOUNDS.items()
    ]
    + [f"coalesce(severity IN ({', '.join(map(literal, SEVERITIES))}), true)"]
)


def validate_arguments(**arguments: int | str | None) -> None:
    """Raise ValueError for the first invalid argument. None values are skipped."""
    for name, value in arguments.items():
        if value is None:
            continue
        if name == "severity" and value not in SEVERITIES:
            raise ValueError(
                f"severity must be {' or '.join(SEVERITIES)}, not {value!r}"
            )
        if name in BOUNDS:
            low, high = BOUNDS[name]
            if not isinstance(value, int) or not low <= value <= high:
                raise ValueError(
                    f"{name} must be a whole number from {low} to {high}, not {value!r}"
                )
