"""Helpers for aliasing columns and aggregating values together with their timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression to its keyword, for ``select`` and ``agg``. Strings are parsed as SQL."""
    return [
        (
            F.expr(f"{expr} AS {quoted(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in expressions.items()
    ]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Spark inlines an expression into every filter that uses it, but does not inline generator output.
    """
    return F.explode(F.array(expr))


def round_half_up(value: ColumnOrName, digits: int) -> Column:
    """Round half up arithmetically, avoiding the per-row string-to-decimal conversion in ``round``."""
    return F.floor(as_column(value) * 10**digits + 0.5) / 10**digits


def max_with_time(value: str, time_col: str = "obs_time_local") -> Column:
    """Aggregate to a struct of the maximum ``value`` and the earliest time at which it occurs.

    Nulls are ignored. Use ``min`` to merge the results of several groups.
    """
    return _min_by_rank(f"-({value})", value, time_col)


def min_with_time(value: str, time_col: str = "obs_time_local") -> Column:
    """Like :func:`max_with_time`, but for the minimum value."""
    return _min_by_rank(value, value, time_col)


def _min_by_rank(rank: str, value: str, time_col: str) -> Column:
    struct_sql = f"named_struct('rank', {rank}, 'at', {time_col}, 'value', {value})"
    return F.expr(f"min({struct_sql}) FILTER (WHERE ({value}) IS NOT NULL)")
