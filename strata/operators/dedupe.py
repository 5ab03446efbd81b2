"""Deduplication: one survivor per key by a total order, exact duplicates, and
the repeated-key check an upsert source must pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__survivor_rank"


def keep_survivor(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order``. Null keys group together.

    ``row_number() == 1`` over the key lets Catalyst plan a partial
    ``WindowGroupLimit`` in every map task before the shuffle, so a hot key
    (a shared account, the null key) reaches the reducer as at most one row per
    map task instead of all of its rows. ``order`` must be a total order for
    the survivor to be defined.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Removes rows identical in every column (null equals null, NaN equals
    NaN); aggregated partially on each task before the shuffle."""
    return df.dropDuplicates()


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "lines") -> DataFrame:
    """Keys occurring on more than one row, with their number of rows."""
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


class RepeatedKeyError(ValueError):
    """An upsert source holds a key more than once."""


def key_profile(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Rows and the largest number of rows sharing one key, in one job."""
    row = (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.max("n"), F.lit(0)).alias("most"))
        .first()
    )
    return int(row["rows"]), int(row["most"])
