"""Format Python values as SQL literals, with full precision and timezone-naive timestamps."""

from collections.abc import Iterable
from datetime import datetime


def sql_value(value: int | float | datetime | None) -> str:
    """Format a number, datetime or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    return f"double('{value}')" if isinstance(value, float) else str(value)


def sql_array(values: Iterable[int | float | None], element_type: str) -> str:
    """Format numbers as a typed SQL array, which may be empty."""
    return f"CAST(array({', '.join(map(sql_value, values))}) AS array<{element_type}>)"
