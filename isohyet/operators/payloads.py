"""Parse API response bodies into flat, typed observations.

A body is *valid* if it is a JSON object whose ``observations`` is a possibly empty array of objects.
The HTTP status is unreliable: error pages and truncated bodies arrive with status 200.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns, evaluate_once, quoted
from isohyet.functions.parsing import cast_text, cast_variant, double_to_exact_int
from isohyet.operators.versions import max_row_per_group
from isohyet.schema import CURRENT_FIELDS, HISTORY_FIELDS, column_type, fields_for
from isohyet.workspace import cut_lineage, session_setting

# Maps a dot-separated payload field path to its output column.
Fields = Mapping[str, str]
# The SQL type of each column that isn't one of the known observation columns.
Types = Mapping[str, str]

# Sort keys that order payloads, and the elements within a payload, from oldest to newest.
PAYLOAD_ORDER = ("fetched_at", "payload_id")
ELEMENT_ORDER = (*PAYLOAD_ORDER, "obs_position")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# A field parsed as a string accepts any JSON value; a variant preserves the original JSON type.
_PARSE_TYPES = {
    "string": "variant",
    "boolean": "variant",
    "bigint": "variant",
    "int": "double",
    "double": "double",
    "date": "string",
    "timestamp": "string",
    "timestamp_ntz": "string",
}

# Number of nesting levels that profile_fields flattens per pass.
_LEVELS_PER_PASS = 3


def parse(payloads: DataFrame, fields: Fields, types: Types | None = None) -> DataFrame:
    """Add ``observations`` (limited to ``fields``) for valid bodies and a ``reason`` for invalid ones.

    The rejection reasons are ``no_body``, ``not_json`` and ``no_observations``.
    """
    # Spark's parser ignores content after the first value, so wrap the body in an array with a sentinel.
    # The body is exactly one value if the sentinel comes second. Random keys prevent collisions with it.
    array_key, sentinel_key = (
        f"{name}_{uuid.uuid4().hex}" for name in ("values", "marker")
    )
    sentinel = f'{{"{sentinel_key}":true}}'
    wrapped = F.concat(
        F.lit(f'{{"{array_key}":['), F.col("body"), F.lit(f",{sentinel}]}}")
    )
    body_schema = f"struct<observations array<{_struct_type(fields, types)}>, {sentinel_key} boolean>"
    parsed = F.from_json(
        wrapped,
        f"flawed string, {array_key} array<{body_schema}>",
        _STRICT_JSON_OPTIONS,
    )
    # The parser tolerates type mismatches, as intended, but it also tolerates syntax errors.
    # To tell them apart, reparse the few bodies flagged as corrupt without type conversion.
    is_json = F.when(
        F.expr("_parsed.flawed IS NULL"), F.get(f"_parsed.{array_key}", 1)[sentinel_key]
    ).otherwise(
        F.get(
            F.from_json(wrapped, f"{array_key} array<string>", _STRICT_JSON_OPTIONS)[
                array_key
            ],
            1,
        )
        == sentinel
    )
    observations = f"get(_parsed.{array_key}, 0).observations"
    reason = rf"""CASE
        WHEN _is_json AND forall({observations}, o -> o IS NOT NULL) THEN NULL
        WHEN _is_json THEN 'no_observations'
        WHEN body RLIKE r'[^ \t\r\n]' THEN 'not_json'
        ELSE 'no_body' END"""
    return (
        payloads.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("_is_json", evaluate_once(is_json))
        .withColumn("reason", F.expr(reason))
        .withColumn("observations", F.expr(f"if(reason IS NULL, {observations}, NULL)"))
        .drop("_parsed", "_is_json")
    )


def parse_history(payloads: DataFrame) -> DataFrame:
    """:func:`parse` history payloads and materialize them for reuse, keeping ``body`` only if invalid."""
    parsed = parse(payloads, HISTORY_FIELDS)
    return cut_lineage(
        parsed.withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid payloads with their original columns and rejection ``reason``."""
    return parsed.where("reason IS NOT NULL").drop("observations")


def with_rejection_reason(payloads: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid payloads."""
    return parse(payloads, {}).drop("observations")


def flatten(
    parsed: DataFrame, fields: Fields, *keep: str, types: Types | None = None
) -> DataFrame:
    """Explode ``observations`` into rows with the ``keep`` columns, ``obs_position`` and ``fields``.

    A missing, mistyped or invalid value becomes null without affecting the rest of its row.
    """
    elements = parsed.select(
        *keep, F.posexplode("observations").alias("obs_position", "element")
    )
    exprs = (
        f"{_value_expr(field, _resolve_type(name, types))} AS {quoted(name)}"
        for field, name in fields.items()
    )
    return elements.selectExpr(*keep, "obs_position", *exprs)


def history_observations(payloads: DataFrame, *columns: str) -> DataFrame:
    """Extract observations from valid history payloads, selecting ``columns`` (default: all)."""
    return _extract_observations(
        payloads, fields_for(HISTORY_FIELDS, columns) or HISTORY_FIELDS
    )


def extended_history_observations(
    payloads: DataFrame, extra_fields: Types
) -> DataFrame:
    """Extract all history columns plus a typed column per extra field. Dots in names become underscores."""
    columns = {field: field.replace(".", "_") for field in extra_fields}
    if conflicts := {*columns, *columns.values()} & {
        *HISTORY_FIELDS,
        *HISTORY_FIELDS.values(),
        *ELEMENT_ORDER,
    }:
        raise ValueError(f"not extra fields: {sorted(conflicts)}")
    types = {columns[field]: sql_type for field, sql_type in extra_fields.items()}
    return _extract_observations(payloads, HISTORY_FIELDS | columns, types)


def current_observations(payloads: DataFrame, *columns: str) -> DataFrame:
    """Extract observations from valid current-conditions payloads, selecting ``columns`` (default: all)."""
    return _extract_observations(
        payloads, fields_for(CURRENT_FIELDS, columns) or CURRENT_FIELDS
    )


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest response for each requested station, whether or not it is valid."""
    return max_row_per_group(payloads, ["station_id"], *PAYLOAD_ORDER)


def union_sources(history: DataFrame, current: DataFrame) -> DataFrame:
    """Union history and current rows by name, tagged with their ``source``; missing columns become null."""
    history = history.selectExpr("'history' AS source", "*")
    current = current.selectExpr("'current' AS source", "*")
    return history.unionByName(current, allowMissingColumns=True)


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count occurrences of each field and JSON type in the valid payloads of each ``source``.

    Each pass flattens a few nesting levels, until no objects remain. If an object has duplicate
    keys, the last value is used.
    """
    payload_cols = ["source", "payload_id", "fetched_at"]
    pass_results = []
    json_type = """CASE regexp_extract(schema_of_variant(value), '^[A-Z]+', 0)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
    with session_setting(
        payloads.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        explode_elements = "explode(variant_get(parse_json(body), '$.observations', 'array<variant>')) AS value"
        valid_payloads = with_rejection_reason(payloads).where("reason IS NULL")
        values = valid_payloads.selectExpr(
            *payload_cols, "string(NULL) AS field", explode_elements
        )
        while not pass_results or not values.isEmpty():
            for _ in range(_LEVELS_PER_PASS):
                values = _opened(values, payload_cols)
            typed = values.withColumn("json_type", F.expr(json_type))
            nested_json = F.expr(
                "if(json_type = 'object', to_json(value), NULL) AS unopened"
            )
            pass_results.append(
                cut_lineage(
                    typed.groupBy(
                        *payload_cols, "field", "json_type", nested_json
                    ).count()
                )
            )
            objects = pass_results[-1].where("json_type = 'object'")
            explode_occurrences = (
                "explode(array_repeat(parse_json(unopened), int(count))) AS value"
            )
            values = objects.selectExpr(*payload_cols, "field", explode_occurrences)
    fields = reduce(DataFrame.union, pass_results).where("json_type != 'object'")
    return fields.groupBy("source", "field", "json_type").agg(
        *alias_columns(
            occurrences="sum(count)",
            payloads="count(DISTINCT payload_id)",
            first_fetched_at="min(fetched_at)",
        )
    )


def _opened(values: DataFrame, keep: list[str]) -> DataFrame:
    """Explode each object-typed variant ``value`` into its members, appending their keys to ``field``."""
    objects = values.withColumn(
        "members", evaluate_once(F.expr("try_cast(value AS map<string, variant>)"))
    )
    members = objects.selectExpr(
        *keep,
        "field",
        "if(members IS NULL, value, NULL) AS plain",
        "explode_outer(members) AS (name, member)",
    )
    return members.where("name IS NOT NULL OR plain IS NOT NULL").selectExpr(
        *keep,
        "concat_ws('.', field, name) AS field",
        "coalesce(member, plain) AS value",
    )


def _extract_observations(
    payloads: DataFrame, fields: Fields, types: Types | None = None
) -> DataFrame:
    return flatten(
        parse(payloads, fields, types), fields, "payload_id", "fetched_at", types=types
    )


def _resolve_type(column: str, types: Types | None) -> str:
    sql_type = (types or {}).get(column, column_type(column))
    if sql_type not in _PARSE_TYPES:
        raise ValueError(
            f"the type of {column} must be one of {', '.join(_PARSE_TYPES)}"
        )
    return sql_type


def _struct_type(fields: Fields, types: Types | None) -> str:
    members, nested = [], {}
    for field, column in fields.items():
        name, dot, subpath = field.partition(".")
        if dot:
            nested.setdefault(name, {})[subpath] = column
        else:
            members.append(
                f"{quoted(name)} {_PARSE_TYPES[_resolve_type(column, types)]}"
            )
    members += [
        f"{quoted(name)} {_struct_type(subfields, types)}"
        for name, subfields in nested.items()
    ]
    return f"struct<{', '.join(members)}>"


def _value_expr(field: str, sql_type: str) -> str:
    field_ref = ".".join(["element", *map(quoted, field.split("."))])
    match _PARSE_TYPES[sql_type]:
        case "double":
            return field_ref if sql_type == "double" else double_to_exact_int(field_ref)
        case "variant":
            return cast_variant(field_ref, sql_type)
        case _:
            return cast_text(field_ref, sql_type)
