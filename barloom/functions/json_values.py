"""Typed accessors for JSON values stored as ``VARIANT``. A type mismatch yields null."""

from __future__ import annotations

# Accepted formats for numeric strings, by target type.
_NUMBER_PATTERNS = {
    "double": r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z",
    "bigint": r"^\s*[+-]?\d+\s*\z",
}


def json_text(value: str) -> str:
    """Extract a JSON string."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def json_number(value: str, target_type: str = "double") -> str:
    """Extract a JSON number. Casting to ``bigint`` truncates the fraction and yields null on overflow."""
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS {target_type}))"


def coerce_json_number(value: str, target_type: str = "double") -> str:
    """Extract a JSON number, or parse a numeric string that is valid for the target type."""
    text = f"CAST({value} AS STRING)"
    parsed = f"IF({text} RLIKE r'{_NUMBER_PATTERNS[target_type]}', try_cast({text} AS {target_type}), NULL)"
    return f"coalesce({json_number(value, target_type)}, {parsed})"
