"""Report queries over the star schema: headline measures, ranked groups,
the decomposition tree, slicer selections and table lookups.

Each ``*_report`` function takes the fact and dimension DataFrames; the
functions named after a report take ``(spark, folder)``, rebuild Gold from
the input tables by one full refresh (lazily, nothing is written) and run
the report, so they can be scheduled directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import enrolments as E
from strata.operators.measures import (
    attribute_members,
    evaluate,
    headline_measures,
    in_selection,
    lowest_member,
    ranked,
    single_row,
)
from strata.operators.star import attach, restrict_by_dimension
from strata.plans import batch
from strata.sources.store import materialized
from strata.sources.tables import InputTables


@dataclass(frozen=True)
class Gold:
    fact: DataFrame
    dim_student: DataFrame
    dim_course: DataFrame


def last_run_date(runs: DataFrame):
    """The calendar's latest run date, as a lazy scalar subquery."""
    return runs.agg(F.max("run_date")).scalar()


def refreshed_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of one full refresh of every accepted extract line, stamped with
    the calendar's last run date (built lazily)."""
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    bronze = batch.bronze_batch(batch.accepted_lines(files, lines), last_run_date(tables.run_calendar()))
    return batch.silver_batch(bronze, exact_dedupe=False)


def refreshed_gold(spark: SparkSession, folder: str) -> Gold:
    silver = refreshed_silver(spark, folder)
    return Gold(batch.fact_performance(silver), batch.dim_student(silver), batch.dim_course(silver))


# --- measures -----------------------------------------------------------------

def kpi_report(fact: DataFrame) -> DataFrame:
    return evaluate(fact, headline_measures())


def single_measure_report(fact: DataFrame, name: str) -> DataFrame:
    return evaluate(fact, {name: headline_measures()[name]})


def default_sums_report(fact: DataFrame) -> DataFrame:
    kinds = dict(fact.dtypes)
    sums = {}
    for c in E.SUMMED_FACT_COLUMNS:
        target = "double" if kinds[c] in ("double", "float") else "bigint"
        sums[c] = F.sum(F.col(c)).cast(target)
    return evaluate(fact, sums)


def category_counts_report(fact: DataFrame) -> DataFrame:
    return fact.groupBy(E.CATEGORY_COLUMN).agg(F.count(F.lit(1)).alias("enrolments"))


def students_by_report(fact: DataFrame, column: str) -> DataFrame:
    """Distinct students per member of ``column``, ranked largest first
    (ties by member). A student in two groups counts in both."""
    counts = evaluate(fact, {"total_students": headline_measures()["total_students"]}, by=[column])
    return ranked(counts, [F.col("total_students").desc(), F.col(column).asc_nulls_first()])


def measure_filter_report(fact: DataFrame, column: str = "Final_Grade", share: int = 10) -> DataFrame:
    """Groups of ``column`` whose distinct students reach 1/``share`` of all
    distinct students: a measure filter applied after aggregation."""
    total = fact.agg(F.count_distinct("Student_ID")).scalar()
    groups = evaluate(fact, {"total_students": headline_measures()["total_students"]}, by=[column])
    return groups.where(F.col("total_students") * F.lit(share) >= total)


def hours_by_age_report(gold: Gold) -> DataFrame:
    rows = attach(gold.fact, gold.dim_student, "Student_ID", ["Age"])
    hours = rows.groupBy("Age").agg(F.sum("Time_Spent_on_Course_hrs").cast("double").alias("hours"))
    return ranked(hours, [F.col("hours").desc(), F.col("Age").asc_nulls_last()])


def rank_by_measure_report(fact: DataFrame) -> DataFrame:
    scores = evaluate(fact, {"average_score": headline_measures()["average_score"]}, by=["Course_ID"])
    return ranked(scores, [F.col("average_score").desc(), F.col("Course_ID").asc()])


def measures_by_course_report(gold: Gold) -> DataFrame:
    measures = {"enrolments": F.count(F.lit(1)).cast("bigint"), **headline_measures()}
    measures.pop("total_courses")
    per_course = evaluate(gold.fact, measures, by=["Course_ID"])
    return attach(per_course, gold.dim_course, "Course_ID", ["Course_Name", "Grade_Level"]).select(
        "Course_ID", "Course_Name", "Grade_Level", "enrolments", "total_students", "average_score",
        "average_completion_days", "average_quiz_score",
    )


def student_rows(gold: Gold) -> DataFrame:
    """Fact rows with their student's attributes (null without a student row)."""
    return attach(gold.fact, gold.dim_student, "Student_ID", list(E.DIM_STUDENT_COLUMNS[1:]))


def measures_by_attribute_report(gold: Gold) -> DataFrame:
    """Headline measures for every member of every student attribute: one
    unpivot and one grouped aggregate over (attribute, member)."""
    rows = student_rows(gold)
    long = attribute_members(
        rows, E.STUDENT_ATTRIBUTES,
        ["Student_ID", "Course_ID", E.SCORE_COLUMN, E.DAYS_COLUMN, "Quiz_Average_Score"],
    )
    measures = {"enrolments": F.count(F.lit(1)).cast("bigint"), **headline_measures()}
    return evaluate(long, measures, by=["attribute", "member"])


def average_days() -> F.Column:
    return F.avg(F.col(E.DAYS_COLUMN)).cast("double")


def decomposition_tree_report(gold: Gold, first: str = "Preferred_Learning_Style",
                              second: str = "Parent_Involvement", path: str = "Visual") -> DataFrame:
    """Average completion days overall, by ``first`` and by ``second`` under
    the ``path`` member of ``first``. One rollup; ``grouping_id`` tells a
    subtotal from a null member."""
    rows = student_rows(gold)
    tree = rows.rollup(first, second).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("enrolments"), average_days().alias("value")
    )
    # grouping_id: 0 → both columns (level 2), 1 → first only (level 1), 3 → none (level 0).
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    out = tree.select(
        level.alias("level"),
        F.col(first).alias("learning_style"),
        F.col(second).alias("parent_involvement"),
        F.col("enrolments").cast("bigint"),
        F.col("value"),
    )
    return out.where((F.col("level") < 2) | (F.col("learning_style") == F.lit(path)))


def top_members_report(gold: Gold, first: str = "Preferred_Learning_Style",
                       second: str = "Parent_Involvement", k: int = 5) -> DataFrame:
    """The ``k`` members with the highest average completion days under each
    parent of the tree (level 1: all rows; level 2: each ``first`` member)."""
    rows = student_rows(gold)
    tree = rows.rollup(first, second).agg(F.grouping_id().alias("_gid"), average_days().alias("value"))
    nodes = tree.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, 2).otherwise(1).cast("int").alias("level"),
        F.when(F.col("_gid") == 0, F.col(first)).alias("parent"),
        F.when(F.col("_gid") == 0, F.col(second)).otherwise(F.col(first)).alias("member"),
        "value",
    )
    top = ranked(nodes, [F.col("value").desc_nulls_last(), F.col("member").asc_nulls_first()],
                 partition=["level", "parent"])
    return top.where(F.col("rank") <= k)


def lowest_value_split_report(gold: Gold, candidates=("Parent_Involvement",),
                              path: tuple[tuple[str, str], ...] = (("Preferred_Learning_Style", "Visual"),)) -> DataFrame:
    rows = student_rows(gold)
    for column, member in path:
        rows = rows.where(F.col(column) == F.lit(member))
    return lowest_member(rows.select(E.DAYS_COLUMN, *candidates), list(candidates), average_days())


def min_split_path_report(gold: Gold, attributes=E.STUDENT_ATTRIBUTES) -> DataFrame:
    """Follows lowest-value splits of average completion days until the
    attributes run out or no member has a value. Each step is one grouped
    aggregate over the rows still in scope; only the chosen (attribute,
    member) pair returns to the driver to build the next step's filter, and
    the number of steps is bounded by the number of attributes."""
    spark = gold.fact.sparkSession
    # Every step scans these rows again, so they are written once to the
    # session's shared checkpoint folder and read back without lineage.
    rows = materialized(student_rows(gold).select(E.DAYS_COLUMN, *attributes))
    remaining = list(attributes)
    steps = []
    while remaining:
        best = lowest_member(rows.select(E.DAYS_COLUMN, *remaining), remaining, average_days()).first()
        if best is None:
            break
        steps.append((len(steps) + 1, best["attribute"], best["member"], best["value"], best["enrolments"]))
        rows = rows.where(F.col(best["attribute"]).cast("string").eqNullSafe(F.lit(best["member"])))
        remaining.remove(best["attribute"])
    schema = "step int, attribute string, member string, value double, enrolments bigint"
    return spark.createDataFrame(steps, schema)


def slicer_values_report(gold: Gold) -> DataFrame:
    def values(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit(column).alias("column_name"), F.col(column).alias("value")).where(
            F.col("value").isNotNull()
        )

    return (
        values(gold.fact, "Status")
        .unionByName(values(gold.fact, "Final_Grade"))
        .unionByName(values(gold.dim_student, "Language_Proficiency"))
        .distinct()
    )


# Columns a saved selection may filter: fact, student and course columns.
SELECTION_COLUMNS = ("Status", "Final_Grade", "Language_Proficiency", "Gender", "Preferred_Learning_Style", "Grade_Level")


def cross_filter_report(gold: Gold, picks: DataFrame) -> DataFrame:
    """Headline measures under every saved selection; a selection with no
    rows in scope gets counts of 0 and null averages.

    Rows with the same values in the slicer columns are in scope of the same
    selections, so selections are matched to the distinct combinations of values,
    of which there are few. Sums then come from one row per combination. For the
    distinct counts, every student and course gathers the selections that any of
    its rows is in, and counts once in each. Fact rows are never multiplied by
    selections."""
    rows = attach(
        attach(gold.fact, gold.dim_student, "Student_ID", ["Language_Proficiency", "Gender", "Preferred_Learning_Style"]),
        gold.dim_course, "Course_ID", ["Grade_Level"],
    # Nulls are left out of the text, so it tells every combination apart.
    ).withColumn("combination", F.to_json(F.struct(*SELECTION_COLUMNS)))
    totals = rows.groupBy("combination", *SELECTION_COLUMNS).agg(
        F.sum(E.SCORE_COLUMN).alias("score"), F.count(E.SCORE_COLUMN).alias("scores"),
        F.sum(E.DAYS_COLUMN).alias("days"), F.count(E.DAYS_COLUMN).alias("finished"),
        F.sum("Quiz_Average_Score").alias("quiz"), F.count("Quiz_Average_Score").alias("quizzes"))
    sums = ["score", "scores", "days", "finished", "quiz", "quizzes"]
    matched = materialized(in_selection(totals, picks, ["combination"], SELECTION_COLUMNS, carry=sums))
    averages = matched.groupBy("selection_id").agg(*[F.sum(c).alias(c) for c in sums])
    scopes = matched.groupBy("combination").agg(F.collect_set("selection_id").alias("selections"))
    scoped = rows.select("Student_ID", "Course_ID", "combination").join(scopes, "combination")

    def members(key: str, name: str) -> DataFrame:
        found = scoped.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_set("selections"))).alias("selections"))
        return found.select(F.explode("selections").alias("selection_id")).groupBy("selection_id").agg(
            F.count(F.lit(1)).alias(name))

    def mean(total: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(total) / F.col(count)).cast("double")

    selections = picks.select("selection_id").distinct()
    out = selections.join(averages, "selection_id", "left").join(
        members("Student_ID", "total_students"), "selection_id", "left").join(
        members("Course_ID", "total_courses"), "selection_id", "left")
    return out.select(
        "selection_id",
        F.coalesce("total_students", F.lit(0)).cast("bigint").alias("total_students"),
        F.coalesce("total_courses", F.lit(0)).cast("bigint").alias("total_courses"),
        mean("score", "scores").alias("average_score"), mean("days", "finished").alias("average_completion_days"),
        mean("quiz", "quizzes").alias("average_quiz_score"),
    )


def coverage_report(gold: Gold) -> DataFrame:
    """Fact rows and orphans in both directions between the fact and its
    dimensions, keys compared exactly; anti joins, combined without a cross
    join."""
    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    return single_row({
        "fact_rows": n(gold.fact),
        "facts_without_student": n(gold.fact.join(gold.dim_student, "Student_ID", "left_anti")),
        "facts_without_course": n(gold.fact.join(gold.dim_course, "Course_ID", "left_anti")),
        "students_without_fact": n(gold.dim_student.join(gold.fact, "Student_ID", "left_anti")),
        "courses_without_fact": n(gold.dim_course.join(gold.fact, "Course_ID", "left_anti")),
    })


def approx_students_report(fact: DataFrame, by: tuple[str, ...] = (), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students (relative standard
    deviation ``rsd``), one mergeable sketch per group."""
    est = F.approx_count_distinct(F.col("Student_ID"), rsd).cast("double").alias("students_estimate")
    return fact.groupBy(*by).agg(est) if by else fact.agg(est)


def table_preview_report(fact: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` fact rows in key order: a per-partition top-n merged
    once (TakeOrderedAndProject), never a full sort."""
    return fact.orderBy(*[F.col(k).asc() for k in E.KEY]).limit(n)


def filter_by_dimension_report(gold: Gold, column: str = "Language_Proficiency", members=("Basic", "Advanced")) -> DataFrame:
    return restrict_by_dimension(gold.fact, gold.dim_student, "Student_ID", column, list(members))
