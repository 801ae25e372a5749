"""Strict casts that return null for invalid values instead of coercing them or raising an error.

They take and return SQL expression strings, so a single ``selectExpr`` can convert a wide row.
"""

from __future__ import annotations

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"

# Accepted format for each type. A plain cast would also accept "2023-7-1 x", "NaN " or "78F".
_TYPE_PATTERNS = {
    "double": r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_TIME}",
    "timestamp": f"{_DATE}T{_TIME}Z",
}


def cast_text(expr: str, sql_type: str) -> str:
    """Cast text to a string, date, timestamp, timestamp_ntz, double or int."""
    if sql_type == "string":
        return f"nullif({expr}, '')"
    if sql_type == "int":
        return double_to_exact_int(cast_text(expr, "double"))
    well_formed = rf"{expr} RLIKE r'\A{_TYPE_PATTERNS[sql_type]}\z'"
    return f"CASE WHEN {well_formed} THEN try_cast({expr} AS {sql_type}) END"


def double_to_exact_int(expr: str) -> str:
    """Cast a double to an int, returning null if it has a fractional part or overflows."""
    return f"CASE WHEN {expr} = rint({expr}) THEN try_cast({expr} AS int) END"


def cast_variant(expr: str, sql_type: str) -> str:
    """Cast a variant to a string, boolean or bigint, returning null if its JSON type does not match."""
    variant_type = f"schema_of_variant({expr})"
    return f"CASE WHEN {variant_type} = '{sql_type.upper()}' THEN cast({expr} AS {sql_type}) END"
