"""Typing of text fields: a fixed contract, or types inferred from the values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import strict_double, strict_int
from strata.functions.text import quoted


def in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns, in this order."""
    return df if df.columns == list(columns) else df.selectExpr(*map(quoted, columns))


def replaced(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """The same columns in the same order, those named in ``rules`` replaced by
    the result of an SQL expression."""
    return df.selectExpr(*[f"{rules[c]} AS {quoted(c)}" if c in rules else quoted(c) for c in df.columns])


def type_fields(df: DataFrame, integer_columns: Sequence[str], decimal_columns: Sequence[str]) -> DataFrame:
    """Casts the named text columns by the strict contract rules; every other
    column (and any named column that is no longer text) passes unchanged,
    and column order is kept. Bad numbers become null."""
    ints, decs = set(integer_columns), set(decimal_columns)
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    rules = {name: strict_int(name) for name in ints & text} | {name: strict_double(name) for name in decs & text}
    return replaced(df, rules)


# Codes for the narrowest type a single value fits: whole numbers by width,
# then decimals, booleans and timestamps; anything else is text.
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _TIMESTAMP, _TEXT = 1, 2, 3, 10, 20, 100
_TYPE_OF_CODE = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _BOOLEAN: "boolean", _TIMESTAMP: "timestamp"}


def _value_code(c):
    """The narrowest type code of one text value; the CASE stops at the first
    type that fits, so most values need one cheap test."""
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"),
              F.when(c.try_cast("int").isNotNull(), F.lit(_INT))
              .when(c.try_cast("bigint").isNotNull(), F.lit(_BIGINT))
              .otherwise(F.lit(_DOUBLE)))
        .when(c.try_cast("double").isNotNull(), F.lit(_DOUBLE))
        .when(F.lower(F.trim(c)).isin("true", "false"), F.lit(_BOOLEAN))
        .when(c.rlike(r"^\s*[0-9]{4}-") & c.try_cast("timestamp").isNotNull(), F.lit(_TIMESTAMP))
        .otherwise(F.lit(_TEXT))
    )


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Types text columns from their values, as a CSV reader with schema
    inference would: whole numbers widen to int, bigint or double, decimals
    are double, and a column of only booleans or only timestamps takes that
    type; any mix with other text stays text.

    One aggregate pass decides all columns (the narrowest and widest type
    code of each, partially aggregated per task), then a projection casts
    them. Values that only look numeric (leading zeros) lose their text
    form, which is why the pipeline itself never infers types.
    """
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    if not names:
        return df
    probes = []
    for i, name in enumerate(names):
        code = _value_code(F.col(name))
        probes += [F.min(code).alias(f"lo{i}"), F.max(code).alias(f"hi{i}")]
    stats = df.agg(*probes).first()
    chosen: dict[str, str] = {}
    for i, name in enumerate(names):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if hi is None:
            continue
        if hi <= _DOUBLE or lo == hi and hi in (_BOOLEAN, _TIMESTAMP):
            chosen[name] = _TYPE_OF_CODE[hi]
    return df.select(*[F.col(n).cast(chosen[n]).alias(n) if n in chosen else F.col(n) for n in df.columns])
