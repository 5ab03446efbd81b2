"""Named measures over a fact table, evaluated under any grouping and filter,
and the drill-down queries built on them (ranked groups, decomposition
trees, lowest-value splits, slicer selections).

A measure is an aggregate ``Column``; ``evaluate`` applies a set of them
after an optional filter and grouping. Distinct counts are exact and always
computed from fact rows, never added up from subtotals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def headline_measures(student: str = "Student_ID", course: str = "Course_ID", score: str = "Performance_Score",
                      days: str = "Completion_Time_Days", quiz: str = "Quiz_Average_Score") -> dict[str, Column]:
    """Distinct students and courses, mean score, mean days to completion
    (unfinished enrolments ignored) and mean quiz score."""
    return {
        "total_students": F.count_distinct(F.col(student)).cast("bigint"),
        "total_courses": F.count_distinct(F.col(course)).cast("bigint"),
        "average_score": F.avg(F.col(score)).cast("double"),
        "average_completion_days": F.avg(F.col(days)).cast("double"),
        "average_quiz_score": F.avg(F.col(quiz)).cast("double"),
    }


def evaluate(fact: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = (), where: Column | None = None,
             having: Column | None = None) -> DataFrame:
    """Measures over the fact rows passing ``where``, grouped by ``by``, with
    groups filtered by ``having`` (a condition on the measure names)."""
    df = fact.where(where) if where is not None else fact
    aggs = [m.alias(name) for name, m in measures.items()]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.where(having) if having is not None else out


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """Adds a 1-based position by ``order`` (which must be total), within
    ``partition`` when given. Used on aggregated results, one row per group."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def attribute_members(df: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivots ``attributes`` to (attribute, member) pairs, members as text,
    keeping the ``keep`` columns of each row: one output row per input row
    and attribute."""
    pairs = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("member")) for a in attributes
    ])
    return df.select(*keep, F.inline(pairs))


def lowest_member(rows: DataFrame, attributes: Sequence[str], value: Column, count_name: str = "enrolments") -> DataFrame:
    """Among every member of every attribute within ``rows``, the one with
    the lowest measure ``value``; null values are ignored, ties go to the
    smaller attribute then member. Empty when no member has a value.

    One aggregate over the unpivoted rows, then a top-1 that Spark plans as
    a per-partition take-ordered, so no group is gathered on one task.
    """
    long = attribute_members(rows, attributes, [c for c in rows.columns if c not in attributes])
    stats = long.groupBy("attribute", "member").agg(value.alias("value"), F.count(F.lit(1)).alias(count_name))
    return (
        stats.where(F.col("value").isNotNull())
        .orderBy(F.col("value").asc(), F.col("attribute").asc(), F.col("member").asc_nulls_first())
        .limit(1)
    )


def in_selection(rows: DataFrame, picks: DataFrame, key: Sequence[str], columns: Sequence[str],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Pairs (selection_id, row key) for rows that pass each saved selection,
    with the row's ``carry`` columns (functionally dependent on the key):
    for every column a selection picks, the row's value equals one of the
    picked members (OR within a column, AND across columns). A null member
    matches nothing and repeated picks change nothing. A pick on any other
    column is an error.

    Evaluated as data, not as one filter per selection: rows are unpivoted
    to (column, value), equi-joined to the picks on (column, member) and
    counted per selection and row; a row is in scope when every picked
    column matched. Carrying the measure inputs through the same aggregate
    avoids joining the pairs back to the rows.
    """
    known = F.coalesce(F.col("column_name").isin(list(columns)), F.lit(False))
    unknown = F.raise_error(F.concat(F.lit("no slicer column "), F.coalesce("column_name", F.lit("null"))))
    picks_used = picks.withColumn("column_name", F.when(known, F.col("column_name")).otherwise(unknown.cast("string")))
    needed = picks_used.groupBy("selection_id").agg(F.count_distinct("column_name").alias("_needed"))
    members = picks_used.where(F.col("member").isNotNull()).select("selection_id", "column_name", "member").distinct()
    long = attribute_members(rows, columns, [*key, *carry]).withColumnRenamed("attribute", "column_name")
    matched = (
        long.join(members, (long["column_name"] == members["column_name"]) & (long["member"] == members["member"]))
        .groupBy("selection_id", *[long[k] for k in key])
        .agg(F.count(F.lit(1)).alias("_matched"), *[F.first(long[c]).alias(c) for c in carry])
    )
    return matched.join(needed, "selection_id").where(F.col("_matched") == F.col("_needed")).select(
        "selection_id", *key, *carry
    )


def single_row(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Combines single-value DataFrames (column ``n``) into one row with a
    column per name, by a union and one conditional aggregate instead of a
    cross join."""
    tagged = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("_name"), F.col("n").cast("bigint").alias("n"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[
        F.coalesce(F.sum(F.when(F.col("_name") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for name in parts
    ])
