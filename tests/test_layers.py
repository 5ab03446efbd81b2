"""Small made-up feeds for the parts of a run that guard or keep its data: the
quality gate, quarantined files, CSV files with line breaks, and histories."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import zlib

from pyspark.sql import functions as F

from strata import enrolments as E
from strata.operators.history import attribute_versions
from strata.plans.gate import QualityGate
from strata.plans.incremental import DailyRun, Locations
from strata.plans.reports import Gold, cross_filter_report
from strata.plans.page import page_report
from strata.sources import landing as L
from strata.sources.drop_folder import read_csv_folder

HEADER = ",".join(E.RAW_COLUMNS)


def line(**fields) -> str:
    """A made-up line of an extract, as CSV."""
    values = dict(Student_ID="T-1", Course_ID="C-1", Enrollment_Date="9/1/2026") | fields
    return ",".join(values.get(c, "") for c in E.RAW_COLUMNS)


def drop(folder, name: str, day: str, *lines: str) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(f"{text}\n" for text in lines))
    at = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (at, at))


def test_fields_keep_line_breaks_quotes_nulls_and_empty_text(spark, tmp_path):
    drop(tmp_path, "a.csv", "2026-09-01T10:00", HEADER, line(Name='"two\nlines, ""quoted"""', Gender='""'),
         line(Student_ID="T-2", Name=" spaced "))
    drop(tmp_path, "none.csv", "2026-09-01T10:00")
    drop(tmp_path, "later.csv", "2026-09-02T00:00", HEADER, line())
    splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # Splits of a few bytes put record ends and quotes in different ones.
        for size in (splits, "97", "13"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            files, lines = read_csv_folder(spark, str(tmp_path), E.RAW_COLUMNS, "2026-09-01")
            assert sorted(r.file_path.split("/")[-1] for r in files.collect()) == ["a.csv"]
            got = [tuple(r) for r in lines.orderBy("line_no").select("line_no", "Student_ID", "Name", "Gender", "Age").collect()]
            assert got == [(1, "T-1", 'two\nlines, "quoted"', "", None), (2, "T-2", " spaced ", None, None)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)


def test_folder_run_lands_one_line_and_quarantines_other_headers(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    swapped = HEADER.replace("Student_ID,Name", "Name,Student_ID")
    drop(feed, "one.csv", "2026-09-01T00:00", HEADER.lower().replace(",", ", "), line())
    drop(feed, "bare.csv", "2026-09-01T12:00", HEADER)
    drop(feed, "swapped.csv", "2026-09-01T13:00", swapped, line(Student_ID="T-9"))
    where = Locations(str(tmp_path / "lake"))
    run = DailyRun.of_folder(spark, str(feed), "2026-09-01", where)
    run.run("2026-09-01", 1)
    assert [r.Student_ID for r in run.store.read(E.FACT).collect()] == ["T-1"]
    assert [(r.file_path.split("/")[-1], r.reason) for r in run.rejected_files().collect()] == [("swapped.csv", "header_differs")]
    assert [r.lines for r in run.landing_log().collect()] == [1]


def test_a_failing_date_changes_no_table_and_later_dates_run(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    drop(feed, "a.csv", "2026-09-01T01:00", HEADER, line())
    drop(feed, "b.csv", "2026-09-02T01:00", HEADER, line(Student_ID=""), line(Student_ID="T-2"))
    drop(feed, "c.csv", "2026-09-04T01:00", HEADER, line(Student_ID="T-3"))
    where = Locations(str(tmp_path / "lake"))
    for run_id, day in enumerate(("2026-09-01", "2026-09-02", "2026-09-03", "2026-09-04"), 1):
        run = DailyRun.of_folder(spark, str(feed), day, where, gate=QualityGate(), until=E.SILVER)
        run.run(day, run_id)
    found = {r.run_id: (r.landed_lines, r.student_id_null_rate, r.kept_share, r.passed) for r in run.quality_log().collect()}
    assert found == {1: (1, 0.0, 1.0, True), 2: (2, 0.5, 0.5, False), 3: (0, None, None, True), 4: (1, 0.0, 1.0, True)}
    assert {r.Student_ID for r in run.store.read(E.BRONZE).collect()} == {"T-1", "T-3"}


def test_versions_have_no_gaps_and_reopen_on_return(spark):
    seen = [("a", 1, "x"), ("a", 2, "x"), ("a", 3, None), ("a", 5, "x"), ("b", 4, None), ("b", 6, None)]
    observed = spark.createDataFrame(seen, "id string, at int, mood string")
    got = {tuple(r) for r in attribute_versions(observed, ["id"], ["mood"], "at").collect()}
    assert got == {("a", "x", 1, 3, False), ("a", None, 3, 5, False), ("a", "x", 5, None, True), ("b", None, 4, None, True)}


def gold(spark) -> Gold:
    """Three made-up enrolments of two students in two courses."""
    def table(schema, *rows):
        return spark.createDataFrame([tuple({**r}.get(f.name) for f in schema.fields) for r in rows], schema)

    def enrolled(student, course, status, score, days):
        return dict(Student_ID=student, Course_ID=course, Status=status, Final_Grade="A", Performance_Score=score,
                    Completion_Time_Days=days, Quiz_Average_Score=10.0, Time_Spent_on_Course_hrs=2.0)

    return Gold(
        table(E.fact_schema(), enrolled("s", "c", "Completed", 40.0, 10), enrolled("s", "d", "Dropped", 20.0, None),
              enrolled("t", "c", "Completed", 30.0, 20)),
        table(E.dim_student_schema(), dict(Student_ID="s", Age=9, Gender="Female", Preferred_Learning_Style="Visual",
                                           Parent_Involvement="Low"), dict(Student_ID="t", Age=8, Gender="Male")),
        table(E.dim_course_schema(), dict(Course_ID="c", Grade_Level="7"), dict(Course_ID="d", Grade_Level="8")),
    )


def test_selections_by_hand(spark):
    picks = spark.createDataFrame([
        (1, "Status", "Completed"), (1, "Status", "Dropped"), (1, "Status", "Dropped"),
        (2, "Status", "Completed"), (2, "Gender", "Female"), (3, "Grade_Level", "9"), (4, "Gender", None),
    ], "selection_id bigint, column_name string, member string")
    got = {tuple(r) for r in cross_filter_report(gold(spark), picks).collect()}
    assert got == {(1, 2, 2, 30.0, 15.0, 10.0), (2, 1, 1, 40.0, 10.0, 10.0), (3, 0, 0, None, None, None),
                   (4, 0, 0, None, None, None)}


def test_page_by_hand(spark):
    page = page_report(gold(spark))
    got = {(r.visual, r.field, r.member): r.value for r in page.collect()}
    assert len(got) == page.count()
    assert got["kpi_summary", None, "average_score"] == 30.0
    assert got["students_by_status", "Status", "Completed"] == 2.0
    assert got["hours_by_age", "Age", "9"] == 4.0
    assert got["decomposition_tree", None, None] == 15.0
    assert got["decomposition_tree", "Preferred_Learning_Style", None] == 20.0
    assert got["decomposition_tree", "Parent_Involvement", "Low"] == 10.0
    assert ("slicer_values", "Language_Proficiency", None) not in got
    assert page.where(F.col("visual") == "slicer_values").count() == 3


def test_landing_takes_less_room_than_fastest_compression(spark, tmp_path):
    names = ["Name", "Score"]
    lines = spark.range(0, 20_000, 1, 1).selectExpr(
        "'a.csv' AS file_path", "TIMESTAMP '2026-09-01 10:00:00' AS modified_at", "CAST(id AS INT) AS line_no",
        "concat('student ', id * 7919 % 1000) AS Name", "CAST(id * 104729 % 997 / 10 AS STRING) AS Score")
    L.write_landing_date(lines, str(tmp_path), names, dt.date(2026, 9, 1))
    (file,) = tmp_path.glob("*/*.gz")
    fastest = zlib.compress(gzip.decompress(file.read_bytes()), 1)
    assert file.stat().st_size < 0.97 * len(fastest)
    assert L.read_landing_date(spark, str(tmp_path), names, "2026-09-01").count() == 20_000
