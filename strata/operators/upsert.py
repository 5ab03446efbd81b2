"""Keyed upsert (merge) as DataFrame operations.

Every merge of the pipeline has one form: match on key equality, replace
the whole matched row, insert the rest, delete nothing. That is

    target LEFT ANTI JOIN source-keys  UNION ALL  source

which equals ``MERGE INTO`` whenever the source holds each key once, so the
source is checked first. The anti join only needs the source's keys: for a
daily batch AQE measures them at runtime and broadcasts them when they are
small, so the large target is scanned and filtered without being shuffled;
beyond the broadcast threshold the same plan falls back to a sort-merge
join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import RepeatedKeyError


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = part if cond is None else cond & part
    return cond


def merged(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """The target after the upsert: target rows whose key the source lacks,
    then every source row, in the target's column order. Null-safe matching
    lets null keys replace each other instead of piling up."""
    source_keys = source.select(*keys)
    kept = target.join(source_keys, key_condition(target, source_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source.select(*target.columns))


SOURCE_FLAG = "_from_source"
COPIES = "_key_copies"


def merged_with_checks(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """``merged`` plus two helper columns for checks observed during the
    write: ``_from_source`` marks source rows and ``_key_copies`` counts
    the source rows sharing each row's key (null keys compared as equal),
    so one pass both writes the result and proves the source unique."""
    counted = source.select(
        *target.columns,
        F.lit(True).alias(SOURCE_FLAG),
        F.count(F.lit(1)).over(Window.partitionBy(*[F.col(k) for k in keys])).alias(COPIES),
    )
    source_keys = source.select(*keys)
    kept = target.join(source_keys, key_condition(target, source_keys, keys, null_safe), "left_anti").select(
        *target.columns, F.lit(False).alias(SOURCE_FLAG), F.lit(1).cast("bigint").alias(COPIES)
    )
    return kept.unionByName(counted)


def merge_checks() -> list[Column]:
    return [
        F.count_if(F.col(SOURCE_FLAG)).alias("source_rows"),
        F.coalesce(F.max(F.when(F.col(SOURCE_FLAG), F.col(COPIES))), F.lit(0)).alias("most_copies"),
    ]


def check_source_unique(metrics, keys: Sequence[str]) -> None:
    if metrics["most_copies"] > 1:
        raise RepeatedKeyError(f"upsert source repeats a key {metrics['most_copies']} times on {list(keys)}")


@dataclass(frozen=True)
class MergeCounts:
    rows_inserted: int
    rows_updated: int
    rows_deleted: int
    total_rows: int

    @property
    def rows_affected(self) -> int:
        return self.rows_inserted + self.rows_updated + self.rows_deleted


def merge_counts(source_rows: int, rows_before: int, rows_after: int) -> MergeCounts:
    """Inserted are source keys absent before (the table grew by exactly
    that many rows); updated are the other source keys, changed or not."""
    inserted = rows_after - rows_before
    return MergeCounts(inserted, source_rows - inserted, 0, rows_after)
