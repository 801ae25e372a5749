"""Data quality rules for measurements, and table completeness profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns, quoted
from isohyet.schema import READINGS

# The violation predicate for each rule. Readings in braces have NaN converted to null, so that a
# missing value doesn't violate any physical rule.
PHYSICAL_RULES = {
    "direction_range": "{wind_direction_avg} NOT BETWEEN 0 AND 360",
    "humidity_range": "{humidity_avg} NOT BETWEEN 0 AND 100",
    "temperature_order": "{temperature_avg} NOT BETWEEN {temperature_low} AND {temperature_high}",
    "gust_order": "{wind_gust_avg} NOT BETWEEN {wind_gust_low} AND {wind_gust_high}",
    "pressure_range": "{pressure_min} <= 0 OR {pressure_min} > {pressure_max}",
}
RULES = {
    "missing_key": "station_id IS NULL OR obs_time_local IS NULL",
    "qc_not_passed": "qc_status IS DISTINCT FROM 1",
    "not_a_number": f"isnan(greatest({', '.join(READINGS)}))",
    **PHYSICAL_RULES,
}


def broken(rule: str) -> str:
    """Return a SQL predicate that is true for rows that violate ``rule``, and false or null otherwise."""
    return RULES[rule].format(**{name: f"nanvl({name}, NULL)" for name in READINGS})


def with_rule_violations(measurements: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that the row violates; empty for a valid row."""
    checks = ", ".join(f"if({broken(rule)}, '{rule}', NULL)" for rule in RULES)
    # Keep the checks in one expression so that codegen doesn't fuse them with the scan of the wide
    # row. The fused method runs five times slower on the JVM.
    violations = (
        f"if(coalesce({checks}) IS NULL, array(), array_compact(array({checks})))"
    )
    return measurements.withColumn("broken_rules", F.expr(violations))


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, non-null and NaN counts in a single pass."""
    counts = []
    for name, sql_type in df.dtypes:
        nan_count = (
            f"count_if(isnan({quoted(name)}))"
            if sql_type in ("double", "float")
            else "0L"
        )
        counts.append(
            f"named_struct('filled', count({quoted(name)}), 'nans', {nan_count})"
        )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return (
        df.agg(
            *alias_columns(row_count="count(*)", counts=f"array({', '.join(counts)})")
        )
        .select("row_count", F.posexplode("counts").alias("position", "counted"))
        .select(
            names[F.col("position")].alias("column_name"),
            "position",
            types[F.col("position")].alias("data_type"),
            "row_count",
            *alias_columns(
                non_null_count="counted.filled - counted.nans", nan_count="counted.nans"
            ),
        )
    )
