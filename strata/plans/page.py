"""The report page: every visual refreshed from the stored Gold tables.

However many visuals there are, two passes over the fact feed them: one
grouping-sets aggregate over its own columns, and one over its rows with their
student's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.measures import headline_measures
from strata.plans.reports import Gold, average_days, student_rows

STYLE, INVOLVEMENT = "Preferred_Learning_Style", "Parent_Involvement"


def _entries(*entries: tuple[str, str | None, Column | None, str | None]) -> Column:
    """What one group adds to the page: (visual, field, member, value) rows."""
    return F.array(*[
        F.struct(
            F.lit(visual).alias("visual"), F.lit(field).cast("string").alias("field"),
            (F.lit(None) if member is None else member).cast("string").alias("member"),
            (F.lit(None) if value is None else F.col(value)).cast("double").alias("value"),
        )
        for visual, field, member, value in entries
    ])


def page_report(gold: Gold, path: str = "Visual") -> DataFrame:
    """One row per visual, field and member, with the value that the visual
    shows; members appear exactly as stored, and slicers offer every non-null
    one. ``path`` is the learning style under which the decomposition tree is
    expanded."""
    measures = headline_measures()
    summary = gold.fact.groupingSets([[], ["Status"], ["Final_Grade"]], "Status", "Final_Grade").agg(
        F.grouping_id().alias("level"), *[m.alias(name) for name, m in measures.items()])
    status, grade = F.col("Status"), F.col("Final_Grade")
    # grouping_id has a bit for each column that a set leaves out, the last column's being 1.
    of_fact = F.when(F.col("level") == 3, _entries(*[("kpi_summary", None, F.lit(name), name) for name in measures])).when(
        F.col("level") == 1,
        _entries(("students_by_status", "Status", status, "total_students"), ("slicer_values", "Status", status, None)),
    ).otherwise(_entries(
        ("students_by_grade", "Final_Grade", grade, "total_students"), ("slicer_values", "Final_Grade", grade, None)))

    tree = student_rows(gold).groupingSets([[], ["Age"], [STYLE], [STYLE, INVOLVEMENT]], "Age", STYLE, INVOLVEMENT).agg(
        F.grouping_id().alias("level"), F.sum("Time_Spent_on_Course_hrs").alias("hours"), average_days().alias("days"))
    of_students = F.when(F.col("level") == 7, _entries(("decomposition_tree", None, None, "days"))).when(
        F.col("level") == 3, _entries(("hours_by_age", "Age", F.col("Age"), "hours"))).when(
        F.col("level") == 5, _entries(("decomposition_tree", STYLE, F.col(STYLE), "days"))).when(
        F.col(STYLE) == path, _entries(("decomposition_tree", INVOLVEMENT, F.col(INVOLVEMENT), "days")))

    levels = gold.dim_student.select("Language_Proficiency").distinct().select(F.inline(_entries(
        ("slicer_values", "Language_Proficiency", F.col("Language_Proficiency"), None))))
    page = summary.select(F.inline(of_fact)).unionByName(tree.select(F.inline(of_students))).unionByName(levels)
    return page.where((F.col("visual") != "slicer_values") | F.col("member").isNotNull())
