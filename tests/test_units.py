"""Small hand-built rows for each rule: typing, survivors, validation,
derived values, dimensions, header matching, Landing round trips and the
CSV drop-folder reader."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import enrolments as E
from strata.functions.parsing import header_matches
from strata.operators.measures import in_selection
from strata.operators.typing import infer_types
from strata.plans import batch
from strata.sources import landing as L
from strata.sources.drop_folder import read_csv_folder

RUN_DATE = "2026-11-20"

# A made-up unfinished enrolment; tests add what they are about.
OPEN = dict(Student_ID="T-730", Course_ID="BIO-2", Course_Name="Field Biology", Name="Noor Testperson",
            Enrollment_Date="9/14/2026")


def lines_df(spark, rows):
    """One file's lines, in order, each ``OPEN`` with changes."""
    columns = ["file_path string", "modified_at timestamp_ntz", "line_no int", *(f"{c} string" for c in E.RAW_COLUMNS)]
    written = dt.datetime(2026, 11, 20, 5, 30)
    values = [("drop/a.csv", written, n, *map({**OPEN, **changes}.get, E.RAW_COLUMNS)) for n, changes in enumerate(rows, 1)]
    return spark.createDataFrame(values, ", ".join(columns))


def silver_of(spark, rows):
    return batch.silver_batch(batch.bronze_batch(lines_df(spark, rows), RUN_DATE))


def test_last_line_of_a_key_wins_also_for_null_keys(spark):
    grades = ["D", "C", "B", "A"]
    keys = ["T-1", None, "T-1", None]
    bronze = batch.bronze_batch(lines_df(spark, [dict(Student_ID=k, Final_Grade=g) for k, g in zip(keys, grades)]), RUN_DATE)
    assert {(r.Student_ID, r.Final_Grade) for r in bronze.collect()} == {("T-1", "B"), (None, "A")}


def test_validation_outcomes_by_course(spark):
    """Each course stands for one way an enrolment can be dated."""
    cases = {
        "same-day": ("10/5/2026", "10/5/2026", (0, "On-Time")),
        "leap-day": ("2/28/2028", "3/1/2028", (2, "On-Time")),
        "last-good-day": ("1/1/2026", "4/1/2026", (90, "On-Time")),
        "a-day-late": ("1/1/2026", "4/2/2026", (91, "Delayed")),
        "open": ("1/1/2026", None, (None, "In-Progress")),
        "impossible-end": ("1/1/2026", "2/30/2026", (None, "In-Progress")),
        "ends-first": ("1/2/2026", "1/1/2026", None),
        "never-began": (None, "1/1/2026", None),
    }
    rows = [dict(Course_ID=c, Enrollment_Date=begin, Completion_Date=end) for c, (begin, end, _) in cases.items()]
    got = {r.Course_ID: (r.Completion_Time_Days, r.Course_Completion_Rate) for r in silver_of(spark, rows).collect()}
    assert got == {c: expected for c, (_, _, expected) in cases.items() if expected}


def test_each_score_counts_with_its_weight(spark):
    rows = [{"Course_ID": column, column: "100"} for column, _ in E.SCORE_WEIGHTS]
    got = {r.Course_ID: r.Performance_Score for r in silver_of(spark, rows).collect()}
    assert got == pytest.approx({column: 100 * weight for column, weight in E.SCORE_WEIGHTS})


def test_student_row_comes_whole_from_the_latest_enrolment(spark):
    silver = silver_of(spark, [
        dict(Course_ID="ART-9", Enrollment_Date="10/30/2026", Name="Noor T. Person"),
        dict(Course_ID="ART-1", Gender="Female"),
        dict(Student_ID="T-731"),
    ])
    students = {r.Student_ID: (r.Name, r.Gender) for r in batch.dim_student(silver).collect()}
    assert students == {"T-730": ("Noor T. Person", "Unknown"), "T-731": ("Noor Testperson", "Unknown")}


def test_numbers_followed_by_a_line_break_are_not_numbers(spark):
    row = batch.bronze_batch(lines_df(spark, [{"Age": "16\n"}]), RUN_DATE).first()
    assert row["Age"] is None


def test_landing_date_without_rows_clears_what_an_earlier_run_left(spark, tmp_path):
    day, root = dt.date(2026, 11, 20), str(tmp_path / "landing")
    rows = lines_df(spark, [{}, {"Course_ID": "BIO-3"}])
    L.write_landing_date(rows, root, E.RAW_COLUMNS, day)
    assert L.read_landing_date(spark, root, E.RAW_COLUMNS, day).count() == 2
    L.write_landing_date(rows.limit(0), root, E.RAW_COLUMNS, day)
    assert L.read_landing_date(spark, root, E.RAW_COLUMNS, day).count() == 0


@pytest.mark.parametrize("text,value", [
    ("015", 15), ("+5", 5), ("-3", -3), ("16.5", None), (" 16", None), ("sixteen", None),
    ("2147483648", None), ("12.0", None),
])
def test_integer_typing(spark, text, value):
    assert batch.bronze_batch(lines_df(spark, [{"Age": text}]), RUN_DATE).first()["Age"] == value


@pytest.mark.parametrize("text,value", [
    ("1e2", 100.0), (" 7", 7.0), ("7 ", 7.0), (".5", 0.5), ("5.", 5.0), ("1,5", None), ("-", None),
    ("n/a", None), ("1.5d", None), ("Infinity", None),
])
def test_decimal_typing(spark, text, value):
    assert batch.bronze_batch(lines_df(spark, [{"Project_Score": text}]), RUN_DATE).first()["Project_Score"] == value


@pytest.mark.parametrize("text,value", [
    ("09/03/2026", dt.date(2026, 9, 3)), ("9/3/2026", dt.date(2026, 9, 3)), ("2/30/2026", None),
    ("3/4/26", None), (" 3/4/2026", None), ("2026-03-04", None), ("n/a", None),
])
def test_strict_dates(spark, text, value):
    silver = silver_of(spark, [{"Enrollment_Date": text, "Completion_Date": None}])
    got = [r["Enrollment_Date"] for r in silver.collect()]
    assert got == [value]


def test_keys_are_exact_text_and_null_keys_group(spark):
    bronze = batch.bronze_batch(lines_df(spark, [
        {"Student_ID": "S1"}, {"Student_ID": " S1"}, {"Student_ID": "s1"},
        {"Student_ID": None}, {"Student_ID": None, "Name": "Second Null"},
    ]), RUN_DATE)
    assert bronze.count() == 4
    assert bronze.where(F.col("Student_ID").isNull()).first()["Name"] == "Second Null"


@pytest.mark.parametrize("header,ok", [
    (",".join(E.RAW_COLUMNS), True),
    (", ".join(E.RAW_COLUMNS), True),
    (",".join(c.lower() for c in E.RAW_COLUMNS), True),
    (",".join(reversed(E.RAW_COLUMNS)), False),
    (",".join(E.RAW_COLUMNS[:-1]), False),
    (None, False),
])
def test_header_rule(spark, header, ok):
    df = spark.createDataFrame([(header,)], "header string")
    assert df.select(header_matches(F.col("header"), E.RAW_COLUMNS)).first()[0] is ok


def test_landing_round_trip_keeps_every_value(spark):
    # Made-up awkward values: nulls, empty text, spaces, quotes, commas,
    # brackets, line breaks, long text and both Unicode forms of an accent.
    odd = [None, "", " lead", "trail ", "a,b", 'q"uote', "[1, 2]", "line\nbreak", "x" * 600,
           "Ren\u00e9e", "Rene\u0301e", " "]
    rows = [("2026-09-01", "raw/f.csv", dt.datetime(2026, 9, 1, 0, 0, 0, 123456), i + 1,
             *[v if c == "Name" else ("S1" if c == "Student_ID" else None) for c in E.RAW_COLUMNS])
            for i, v in enumerate(odd)]
    schema = "processing_date string, file_path string, modified_at timestamp_ntz, line_no int, " + ", ".join(
        f"{c} string" for c in E.RAW_COLUMNS)
    root = tempfile.mkdtemp(prefix="strata-landing-")
    L.write_landing(spark.createDataFrame(rows, schema), root, E.RAW_COLUMNS)
    back = {r["line_no"]: r for r in L.read_landing(spark, root, E.RAW_COLUMNS).collect()}
    assert [back[i + 1]["Name"] for i in range(len(odd))] == odd
    assert back[1]["modified_at"] == dt.datetime(2026, 9, 1, 0, 0, 0, 123456)
    # Rewriting the date replaces it rather than appending.
    L.write_landing(spark.createDataFrame(rows[:2], schema), root, E.RAW_COLUMNS)
    assert L.read_landing(spark, root, E.RAW_COLUMNS).count() == 2
    assert L.read_landing_date(spark, root, E.RAW_COLUMNS, "2026-09-13").count() == 0


def test_csv_folder_reader(spark):
    folder = tempfile.mkdtemp(prefix="strata-drop-")
    header = ",".join(E.RAW_COLUMNS)
    line = ",".join('"Smith, Jo"' if c == "Name" else ("S9" if c == "Student_ID" else "") for c in E.RAW_COLUMNS)
    with open(os.path.join(folder, "extract_01.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + line + "\n" + line.replace("S9", "S8") + "\n")
    with open(os.path.join(folder, "empty.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
    manifest, lines = read_csv_folder(spark, folder, E.RAW_COLUMNS)
    assert manifest.count() == 2
    got = sorted((r["line_no"], r["Student_ID"], r["Name"], r["Age"]) for r in lines.collect())
    assert got == [(1, "S9", "Smith, Jo", None), (2, "S8", "Smith, Jo", None)]


def test_inferred_types(spark):
    df = spark.createDataFrame([("007", "1.5", "x"), ("12", "2", None)], "a string, b string, c string")
    typed = infer_types(df)
    assert dict(typed.dtypes) == {"a": "int", "b": "double", "c": "string"}
    assert sorted(r["a"] for r in typed.collect()) == [7, 12]


def test_csv_folder_reader_numbers_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="strata-drop-big-")
    header = ",".join(E.RAW_COLUMNS)
    # A made-up file large enough to be read as several splits.
    body = "\n".join(",".join(f"S{i}" if c == "Student_ID" else ("x" * 40) for c in E.RAW_COLUMNS)
                     for i in range(1, 4001))
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + body + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        _, lines = read_csv_folder(spark, folder, E.RAW_COLUMNS)
        got = {r["line_no"]: r["Student_ID"] for r in lines.select("line_no", "Student_ID").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4000
    assert all(got[i] == f"S{i}" for i in range(1, 4001))


def test_pick_on_an_unknown_column_is_an_error(spark):
    rows = spark.createDataFrame([(1, "open"), (2, "shut")], "id int, door string")
    picks = spark.createDataFrame([(5, "door", "open")], "selection_id int, column_name string, member string")
    assert [tuple(r) for r in in_selection(rows, picks, ["id"], ["door"]).collect()] == [(5, 1)]
    odd = picks.union(spark.createDataFrame([(5, "window", "open")], picks.schema))
    with pytest.raises(Exception, match="no slicer column window"):
        in_selection(rows, odd, ["id"], ["door"]).collect()
