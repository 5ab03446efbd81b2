"""Star-schema modelling: dimensions, facts and their lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_survivor


def dimension(df: DataFrame, key: Sequence[str], columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``, every value taken from the single survivor row by
    ``order`` (never a mix of rows), projected to ``columns``."""
    return keep_survivor(df, key, order).select(*columns)


def fact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fact projection at the input's grain."""
    return df.select(*columns)


def attach(fact_df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Many-to-one lookup: every fact row once, with the dimension's
    ``columns`` (null where the dimension has no row). The dimension is unique
    on ``key``, so the row count equals the fact's. The join strategy is left
    to AQE, which broadcasts the dimension only when its measured size is
    under the broadcast threshold."""
    return fact_df.join(dim.select(key, *columns), key, "left").select(*fact_df.columns, *columns)


def restrict_by_dimension(fact_df: DataFrame, dim: DataFrame, key: str, column: str, members: Sequence[object]) -> DataFrame:
    """Fact rows whose dimension row holds one of ``members`` in ``column``:
    a left semi join, so no fact row is repeated and facts without a
    dimension row drop out."""
    chosen = dim.where(F.col(column).isin(list(members))).select(key)
    return fact_df.join(chosen, key, "left_semi")
