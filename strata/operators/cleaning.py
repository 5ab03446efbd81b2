"""Row-level validation and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parsing import strict_mdy_date
from strata.functions.text import literal, quoted
from strata.operators.typing import replaced


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps rows whose ``columns`` are all non-null; text such as ``n/a`` or
    spaces counts as present."""
    return df.where(" AND ".join(f"{quoted(c)} IS NOT NULL" for c in columns)) if columns else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces nulls, and NaN in floating columns, with per-column defaults.
    Columns not named keep their nulls."""
    rules = {}
    for field in df.schema.fields:
        if field.name in defaults:
            value = quoted(field.name)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                value = f"nanvl({value}, NULL)"
            kind = field.dataType.simpleString()
            rules[field.name] = f"coalesce({value}, CAST({literal(defaults[field.name])} AS {kind}))"
    return replaced(df, rules)


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parses the named text columns as month/day/year dates in place;
    anything else becomes null."""
    return replaced(df, {c: strict_mdy_date(c) for c in columns})


def date_order_ok(start: Column, end: Column) -> Column:
    """Unfinished (no end), or finished on or after the start; an end without a
    start fails."""
    return end.isNull() | (start.isNotNull() & (end >= start))


def date_order_filter(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(date_order_ok(F.col(start), F.col(end)))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count`` (NaN is not
    null), from a single aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_count)")


class NullConstraintError(ValueError):
    """A required column holds nulls."""


def null_count_exprs(columns: Sequence[str]) -> list[Column]:
    """Aggregates counting nulls per column, for use with ``DataFrame.observe``
    so a write can check its own output without a second pass."""
    return [F.expr(f"count_if({quoted(c)} IS NULL) AS `nulls:{c}`") for c in columns]


def check_null_counts(metrics: Mapping[str, int], table: str) -> None:
    bad = {k.split(":", 1)[1]: v for k, v in metrics.items() if k.startswith("nulls:") and v}
    if bad:
        raise NullConstraintError(f"{table}: required columns hold nulls: {bad}")
